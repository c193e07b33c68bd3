SELECT unnest(range(1, 14))::INTEGER AS line_number,
       unnest(['rows_before_cleaning', 'rows_after_cleaning', 'columns_before_cleaning', 'columns_after_cleaning',
               'columns_dropped', 'listing_after_close_flag', 'purchase_after_close_flag',
               'negative_timeline_flag', 'missing_coordinate_flag', 'zero_coordinate_flag',
               'positive_longitude_flag', 'implausible_coordinate_flag', 'invalid_numeric_flag_removed']) AS item,
       unnest(sizes::VARCHAR[] || [dropped] || flags::VARCHAR[]) AS item_value
FROM (SELECT [count(*), count(*) FILTER (NOT invalid_numeric_flag), 51, 33] AS sizes,
             [UNPACK(count(nullif(COLUMNS('_flag$'), false)))] AS flags
      FROM sales),
     (SELECT array_to_string(list(column_name)[25:50], ', ') AS dropped FROM sold_columns)

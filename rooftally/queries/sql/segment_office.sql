SELECT split_part(segment, '_', 1) AS side, key_1 AS office_name, * EXCLUDE (segment, key_1, key_2)
FROM segment_summaries WHERE segment IN ('list_office', 'buyer_office')

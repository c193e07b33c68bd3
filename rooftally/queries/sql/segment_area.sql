SELECT key_1 AS county_or_parish, key_2 AS mls_area_major, * EXCLUDE (segment, key_1, key_2)
FROM segment_summaries WHERE segment = 'area'

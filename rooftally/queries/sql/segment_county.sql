SELECT key_1 AS county_or_parish, * EXCLUDE (segment, key_1, key_2) FROM segment_summaries WHERE segment = 'county'

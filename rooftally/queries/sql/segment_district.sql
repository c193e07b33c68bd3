SELECT key_1 AS unified_school_district, * EXCLUDE (segment, key_1, key_2)
FROM segment_summaries WHERE segment = 'district'

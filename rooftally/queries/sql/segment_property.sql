SELECT key_1 AS property_type, key_2 AS property_sub_type, * EXCLUDE (segment, key_1, key_2)
FROM segment_summaries WHERE segment = 'property'

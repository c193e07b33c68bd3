SELECT key_1 AS list_office_name, key_2 AS buyer_office_name, * EXCLUDE (segment, key_1, key_2)
FROM segment_summaries WHERE segment = 'office_pair'

SELECT property_type, count(*) AS row_count, 100.0 * count(*) / (SELECT count(*) FROM sold_extracts) AS row_percent
FROM sold_extracts GROUP BY property_type

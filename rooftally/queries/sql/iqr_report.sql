SELECT fences.*, p[1] AS p01, p[2] AS p05, p[3] AS p50, p[4] AS p95, p[5] AS p99,
       coalesce(outliers, 0) AS outlier_count,
       100.0 * outlier_count / (SELECT nullif(count(*), 0) FROM sales) AS outlier_percent
FROM fences
LEFT JOIN (SELECT field, quantile_cont(field_value, [0.01, 0.05, 0.5, 0.95, 0.99]) AS p
           FROM key_values GROUP BY field) USING (field)
LEFT JOIN (SELECT field, count(*) AS outliers FROM outlying_values GROUP BY field) USING (field)

SELECT segment,
       (row_number() OVER (PARTITION BY segment
                           ORDER BY transactions DESC, key_1 NULLS LAST, key_2 NULLS LAST))::INTEGER AS segment_rank,
       key_1, key_2, transactions, median_close_price
FROM segment_summaries QUALIFY segment_rank <= 10

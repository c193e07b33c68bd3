WITH RECURSIVE members AS (
    SELECT feed, row_id, listing_key,
           list_filter([feed || row_id, 'key' || listing_key, 'home' || address || chr(10) || postal_code],
                       lambda tag: tag IS NOT NULL) AS tags
    FROM (FROM listings UNION ALL FROM sales)
),
tagged AS (SELECT feed, row_id, listing_key, unnest(tags) AS tag FROM members),
links AS (
    SELECT DISTINCT a.feed, a.row_id, b.feed AS other_feed, b.row_id AS other_row_id, b.listing_key
    FROM tagged AS a JOIN tagged AS b USING (tag)
),
reachable AS (
    FROM links
    UNION
    SELECT r.feed, r.row_id, l.other_feed, l.other_row_id, l.listing_key
    FROM reachable AS r JOIN links AS l ON l.feed = r.other_feed AND l.row_id = r.other_row_id
)
SELECT feed, row_id, min(other_feed) AS first_feed,
       first(other_row_id ORDER BY other_feed, other_row_id) AS first_row_id, count(*) AS record_count,
       count(DISTINCT listing_key) AS listing_keys
FROM reachable GROUP BY ALL

-- Catalogue rows per segment.
SELECT segment, CAST(COUNT(*) AS BIGINT) AS product_count
FROM dim_product
GROUP BY segment

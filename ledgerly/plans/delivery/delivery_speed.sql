-- Speed of every trip with a duration, with its pizza count.
WITH trips AS (
    SELECT order_id, runner_id,
           CASE WHEN pickup_time = 'null' THEN NULL
                ELSE CAST(strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_time,
           CAST(NULLIF(regexp_extract(distance, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance,
           CAST(NULLIF(regexp_extract(duration, '^\s*([0-9]+)', 1), '') AS INTEGER) AS duration,
           CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
    FROM (SELECT DISTINCT * FROM runner_orders) r
), counts AS (
    SELECT order_id, COUNT(*) AS n FROM customer_orders GROUP BY order_id
)
SELECT t.order_id, CAST(coalesce(c.n, 0) AS BIGINT) AS pizza_count, t.runner_id, t.distance,
       CASE WHEN t.duration <> 0 THEN CAST((12000 * CAST(round(t.distance * 10000) AS HUGEINT) + 10000 * abs(t.duration))
                 // (20000 * abs(t.duration)) AS DOUBLE) / 100 END AS avg_speed
FROM trips t LEFT JOIN counts c ON c.order_id = t.order_id
WHERE t.duration IS NOT NULL

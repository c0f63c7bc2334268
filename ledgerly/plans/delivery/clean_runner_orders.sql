-- Typed trips, one per distinct raw row.
WITH trips AS (
    SELECT order_id, runner_id,
           CASE WHEN pickup_time = 'null' THEN NULL
                ELSE CAST(strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_time,
           CAST(NULLIF(regexp_extract(distance, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance,
           CAST(NULLIF(regexp_extract(duration, '^\s*([0-9]+)', 1), '') AS INTEGER) AS duration,
           CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
    FROM (SELECT DISTINCT * FROM runner_orders) r
)
SELECT * FROM trips

-- Final per-runner delivered orders and km, each delivered order once.
WITH delivered AS (
    SELECT DISTINCT order_id, runner_id,
           CAST(NULLIF(regexp_extract(distance, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS km
    FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
)
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS delivered, SUM(km) AS km
FROM delivered GROUP BY runner_id

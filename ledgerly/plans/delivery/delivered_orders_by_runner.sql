-- Distinct delivered orders per runner.
SELECT runner_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS delivered
FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')
GROUP BY runner_id

-- Delivered pizzas per customer with and without changes.
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE NOT (exclusions IS NULL OR exclusions IN ('', 'null')) OR NOT (extras IS NULL OR extras IN ('', 'null'))) AS BIGINT) AS atleastone_changes,
       CAST(COUNT(*) FILTER (WHERE (exclusions IS NULL OR exclusions IN ('', 'null')) AND (extras IS NULL OR extras IN ('', 'null'))) AS BIGINT) AS no_change
FROM customer_orders
WHERE order_id IN (SELECT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null'))
GROUP BY customer_id

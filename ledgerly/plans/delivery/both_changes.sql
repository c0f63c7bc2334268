-- Pizzas with both exclusions and extras.
SELECT CAST(COUNT(*) FILTER (WHERE NOT (exclusions IS NULL OR exclusions IN ('', 'null')) AND NOT (extras IS NULL OR extras IN ('', 'null'))) AS BIGINT) AS pizzas_with_change
FROM customer_orders

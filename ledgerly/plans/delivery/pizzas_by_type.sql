-- Pizzas per type.
SELECT pizza_id, CAST(COUNT(*) AS BIGINT) AS orders FROM customer_orders GROUP BY pizza_id

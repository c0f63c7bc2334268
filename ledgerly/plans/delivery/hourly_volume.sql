-- Pizzas per hour of day.
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, CAST(COUNT(*) AS BIGINT) AS pizza_sold FROM customer_orders GROUP BY 1

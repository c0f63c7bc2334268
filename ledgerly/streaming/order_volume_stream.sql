-- Final hourly pizza counts over all order lines.
SELECT CAST(date_trunc('hour', order_time) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', order_time) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       CAST(COUNT(*) AS BIGINT) AS pizzas
FROM customer_orders
GROUP BY 1, 2

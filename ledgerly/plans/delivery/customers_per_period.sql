-- Distinct customers per month, quarter and year.
SELECT period, CAST(date_trunc(period, order_time) AS DATE) AS starts, COUNT(DISTINCT customer_id) AS customers
FROM customer_orders, (VALUES ('month'), ('quarter'), ('year')) periods(period)
WHERE order_time IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL

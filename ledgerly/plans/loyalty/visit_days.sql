-- Distinct order dates per customer.
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS num_visits_date
FROM diner_sales
GROUP BY customer_id

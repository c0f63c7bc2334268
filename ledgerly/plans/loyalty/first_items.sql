-- Distinct items bought on each customer's first day, over purchases of known products.
WITH bought AS (
    SELECT s.customer_id, s.order_date, m.product_name,
           MIN(s.order_date) OVER (PARTITION BY s.customer_id) AS first_day
    FROM diner_sales s
    JOIN diner_menu m ON m.product_id = s.product_id
)
SELECT DISTINCT customer_id AS cust_id, product_name AS name
FROM bought
WHERE order_date = first_day

-- Each customer's most bought item names, ties kept.
WITH counts AS (
    SELECT s.customer_id, m.product_name, COUNT(*) AS n
    FROM diner_sales s
    JOIN diner_menu m ON m.product_id = s.product_id
    GROUP BY s.customer_id, m.product_name
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY n DESC) AS r FROM counts
)
SELECT customer_id AS id, product_name AS name FROM ranked WHERE r = 1

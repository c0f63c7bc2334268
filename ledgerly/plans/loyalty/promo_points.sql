-- Members' January points: 20 per dollar from the join date to 6 days later, else 20 on 'ramen bowl', else 10.
WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM diner_members
)
SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN s.order_date BETWEEN b.join_date AND b.join_date + 6 THEN 20
                               WHEN m.product_name = 'ramen bowl' THEN 20
                               ELSE 10 END) AS BIGINT) AS total_pts
FROM diner_sales s
JOIN members b ON b.customer_id = s.customer_id
LEFT JOIN diner_menu m ON m.product_id = s.product_id
WHERE month(s.order_date) = 1
GROUP BY s.customer_id

-- 10 points per dollar, 20 per dollar on 'ramen bowl'.
SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'ramen bowl' THEN 20 ELSE 10 END) AS BIGINT) AS total_pts
FROM diner_sales s
LEFT JOIN diner_menu m ON m.product_id = s.product_id
GROUP BY s.customer_id

-- Fiscal quarter (Sep-Nov = 1) of fiscal 2020 with the largest sold quantity; lowest quarter on a tie.
SELECT CAST(CASE WHEN month(date) IN (9, 10, 11) THEN 1
                 WHEN month(date) IN (12, 1, 2) THEN 2
                 WHEN month(date) IN (3, 4, 5) THEN 3
                 ELSE 4 END AS INTEGER) AS quarter,
       CAST(SUM(sold_quantity) AS BIGINT) AS total_sold_quantity
FROM fact_sales_monthly
WHERE fiscal_year = 2020
GROUP BY 1
ORDER BY total_sold_quantity DESC NULLS LAST, quarter
LIMIT 1

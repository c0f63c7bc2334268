-- Gross sales per calendar month for chain 'Brightlane Direct', priced by the sale's fiscal year.
WITH prices AS (
    SELECT DISTINCT product_code, fiscal_year, gross_price FROM fact_gross_price
)
SELECT CAST(month(s.date) AS INTEGER) AS month,
       CAST(year(s.date) AS INTEGER) AS year,
       CAST(SUM(s.sold_quantity * p.gross_price) AS DECIMAL(38, 4)) AS gross_sales_amount
FROM fact_sales_monthly s
JOIN prices p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
WHERE s.customer_code IN (SELECT customer_code FROM dim_customer WHERE customer = 'Brightlane Direct')
GROUP BY 1, 2

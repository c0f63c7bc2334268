-- Net sales, cost and margin per fiscal year and division, sale by sale.
WITH price AS (
    SELECT DISTINCT product_code, fiscal_year, gross_price FROM fact_gross_price
), cost AS (
    SELECT product_code, fiscal_year, MAX(manufacturing_cost) AS cost FROM fact_yearly_terms
    WHERE manufacturing_cost IS NOT NULL GROUP BY ALL
), discount AS (
    SELECT customer_code, fiscal_year, AVG(pre_invoice_discount_pct) AS discount FROM fact_yearly_terms
    WHERE customer_code IS NOT NULL GROUP BY ALL
), total AS (
    SELECT s.fiscal_year, p.division, SUM(s.sold_quantity * CAST(g.gross_price AS DECIMAL(28, 4))) AS gross_sales,
           SUM(CAST(s.sold_quantity * CAST(g.gross_price AS DECIMAL(28, 4)) AS DOUBLE) * (1 - COALESCE(d.discount, 0))) AS net_sales,
           SUM(s.sold_quantity * CAST(c.cost AS DECIMAL(28, 4))) AS total_cost
    FROM fact_sales_monthly s JOIN dim_product p USING (product_code)
    JOIN price g ON g.product_code = s.product_code AND g.fiscal_year = s.fiscal_year
    JOIN cost c ON c.product_code = s.product_code AND c.fiscal_year = s.fiscal_year
    LEFT JOIN discount d ON d.customer_code = s.customer_code AND d.fiscal_year = s.fiscal_year
    WHERE s.sold_quantity IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN net_sales <> 0 THEN 100 * (net_sales - CAST(total_cost AS DOUBLE)) / net_sales END AS margin_pct FROM total

-- Change in gross sales from fiscal 2020 to 2021 per division, by volume, price, new and dropped products.
WITH prices AS (
    SELECT DISTINCT product_code, fiscal_year, gross_price FROM fact_gross_price
), sold AS (
    SELECT division, product_code, s.fiscal_year AS y, SUM(sold_quantity) AS q, ANY_VALUE(gross_price) AS p
    FROM fact_sales_monthly s JOIN dim_product USING (product_code) JOIN prices USING (product_code, fiscal_year)
    WHERE s.fiscal_year IN (2020, 2021) AND sold_quantity IS NOT NULL GROUP BY ALL
), products AS (
    SELECT COALESCE(a.division, b.division) AS division, a.q AS q0, a.p AS p0, b.q AS q1, b.p AS p1
    FROM (SELECT * FROM sold WHERE y = 2020) a FULL JOIN (SELECT * FROM sold WHERE y = 2021) b ON a.product_code = b.product_code
)
SELECT division,
       CAST(COALESCE(SUM(q0 * p0), 0) AS DECIMAL(38, 4)) AS sales_before,
       CAST(COALESCE(SUM((q1 - q0) * p0), 0) AS DECIMAL(38, 4)) AS volume_effect,
       CAST(COALESCE(SUM((p1 - p0) * q1), 0) AS DECIMAL(38, 4)) AS price_effect,
       CAST(COALESCE(SUM(CASE WHEN q0 IS NULL THEN q1 * p1 END), 0) AS DECIMAL(38, 4)) AS new_products,
       CAST(COALESCE(SUM(CASE WHEN q1 IS NULL THEN -q0 * p0 END), 0) AS DECIMAL(38, 4)) AS dropped_products,
       CAST(COALESCE(SUM(q1 * p1), 0) AS DECIMAL(38, 4)) AS sales_after
FROM products GROUP BY division

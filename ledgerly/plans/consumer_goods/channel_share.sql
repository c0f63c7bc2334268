-- Gross sales (millions, 2 dp) and share of the total (2 dp) per channel in fiscal 2021.
WITH prices AS (
    SELECT DISTINCT product_code, fiscal_year, gross_price FROM fact_gross_price
), per_channel AS (
    SELECT c.channel, CAST(SUM(s.sold_quantity * p.gross_price) * 10000 AS HUGEINT) AS units
    FROM fact_sales_monthly s
    JOIN dim_customer c ON c.customer_code = s.customer_code
    JOIN prices p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
    WHERE s.fiscal_year = 2021
    GROUP BY c.channel
), with_total AS (
    SELECT channel, units, SUM(units) OVER () AS total FROM per_channel
)
SELECT channel,
       CAST(CAST(sign(units) * ((2 * abs(units) + 100000000) // 200000000) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS gross_sales_mln,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(units) * sign(total)
            * ((20000 * abs(units) + abs(total)) // (2 * abs(total))) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) END AS percentage
FROM with_total

-- Monthly share of sales on Retail and Shopify, 2 dp.
WITH clean AS (
    SELECT CAST(strptime(week_date, '%d/%m/%y') AS DATE) AS to_date,
           CAST(weekofyear(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS week_num,
           CAST(month(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS month_num,
           CAST(year(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS calendar_year,
           region, platform,
           CASE WHEN segment = 'null' THEN 'unknown' ELSE segment END AS segment,
           CASE right(CASE WHEN segment = 'null' THEN 'unknown' ELSE segment END, 1)
                WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
           transactions, sales
    FROM weekly_sales
), per_month AS (
    SELECT calendar_year, month_num,
           SUM(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END) AS retail,
           SUM(CASE WHEN platform = 'Shopify' THEN sales ELSE 0 END) AS shopify,
           SUM(sales) AS total
    FROM clean WHERE to_date IS NOT NULL
    GROUP BY calendar_year, month_num
)
SELECT calendar_year, month_num,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(retail) * sign(total) * ((CAST(20000 AS HUGEINT) * abs(retail) + abs(total)) // (2 * abs(total))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(30, 2)) END AS pct_retail,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(shopify) * sign(total) * ((CAST(20000 AS HUGEINT) * abs(shopify) + abs(total)) // (2 * abs(total))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(30, 2)) END AS pct_shopify
FROM per_month

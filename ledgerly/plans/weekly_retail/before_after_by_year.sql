-- Weeks 13-24 against 25-37 for 2018, 2019 and 2020, percentage to 2 dp.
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
), sums AS (
    SELECT calendar_year,
           SUM(CASE WHEN week_num BETWEEN 13 AND 24 THEN sales END) AS b,
           SUM(CASE WHEN week_num BETWEEN 25 AND 37 THEN sales END) AS a
    FROM clean
    WHERE calendar_year IN (2018, 2019, 2020) AND week_num BETWEEN 13 AND 37
    GROUP BY calendar_year
)
SELECT calendar_year, CAST(b AS BIGINT) AS before_change, CAST(a AS BIGINT) AS after_change,
       CAST(a - b AS BIGINT) AS diff,
       CASE WHEN b <> 0 THEN CAST(CAST(sign((a - b)) * sign(b) * ((CAST(20000 AS HUGEINT) * abs((a - b)) + abs(b)) // (2 * abs(b))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(30, 2)) END AS pct
FROM sums

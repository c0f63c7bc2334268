-- Weeks 1..52 that are no row's ISO week.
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
)
SELECT CAST(w AS INTEGER) AS weeks
FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT week_num FROM clean WHERE week_num IS NOT NULL)

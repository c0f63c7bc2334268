-- Hospitals with the most and the fewest total deaths over the clean rows, ties kept.
WITH totals AS (
    SELECT hospital, county, SUM(death_count) AS total
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
    GROUP BY hospital, county
    HAVING SUM(death_count) IS NOT NULL
)
SELECT hospital, county, CAST(total AS BIGINT) AS total,
       CASE WHEN total = (SELECT MAX(total) FROM totals) THEN 'most' ELSE 'fewest' END AS extreme
FROM totals
WHERE total = (SELECT MAX(total) FROM totals) OR total = (SELECT MIN(total) FROM totals)

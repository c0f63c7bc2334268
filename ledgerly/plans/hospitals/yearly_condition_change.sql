-- Deaths per condition and year against the previous year present.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
), totals AS (
    SELECT incident_year, procedure_condition, SUM(death_count) AS totals FROM clean GROUP BY 1, 2
)
SELECT incident_year, procedure_condition, CAST(totals AS BIGINT) AS totals,
       coalesce(CAST(LAG(incident_year) OVER w AS VARCHAR), 'first year') AS previous_year,
       CAST(LAG(totals) OVER w AS BIGINT) AS previous_death_count,
       CAST(totals - LAG(totals) OVER w AS BIGINT) AS diff
FROM totals
WINDOW w AS (PARTITION BY procedure_condition ORDER BY incident_year)

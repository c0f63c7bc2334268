-- Per year the conditions with the largest non-NULL death total.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
), totals AS (
    SELECT incident_year, procedure_condition, SUM(death_count) AS t FROM clean GROUP BY 1, 2
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY incident_year ORDER BY t DESC NULLS LAST) AS r FROM totals WHERE t IS NOT NULL
)
SELECT incident_year, procedure_condition FROM ranked WHERE r = 1

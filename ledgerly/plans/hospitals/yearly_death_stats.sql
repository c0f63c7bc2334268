-- Yearly deaths, cases, floored mean, min and max over complete rows.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
)
SELECT incident_year, CAST(SUM(death_count) AS BIGINT) AS yearly_death, CAST(SUM(cases) AS BIGINT) AS yearly_cases,
       CAST(floor(AVG(death_count)) AS BIGINT) AS avg_death, MIN(death_count) AS minimum_death_yearly,
       MAX(death_count) AS max_death_yearly
FROM clean WHERE death_count IS NOT NULL AND cases IS NOT NULL
GROUP BY incident_year

-- Deaths per hospital against those expected at the general rate of each year and condition.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
), complete AS (
    SELECT * FROM clean WHERE death_count IS NOT NULL AND cases IS NOT NULL
), general AS (
    SELECT incident_year, procedure_condition,
           CASE WHEN SUM(cases) = 0 THEN 0 ELSE CAST(SUM(death_count) AS DOUBLE) / SUM(cases) END AS rate
    FROM complete GROUP BY incident_year, procedure_condition
), hospitals AS (
    SELECT hospital_id, MIN(hospital) AS hospital, CAST(SUM(cases) AS BIGINT) AS cases,
           CAST(SUM(death_count) AS BIGINT) AS deaths, SUM(cases * rate) AS expected_deaths
    FROM complete JOIN general USING (incident_year, procedure_condition)
    WHERE hospital_id IS NOT NULL GROUP BY hospital_id
)
SELECT *, CASE WHEN expected_deaths <> 0 THEN deaths / expected_deaths END AS mortality_ratio FROM hospitals

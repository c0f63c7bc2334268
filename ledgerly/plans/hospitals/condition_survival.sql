-- Cases, survivors over complete rows and survival percentage per year and condition.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
), sums AS (
    SELECT incident_year, procedure_condition, SUM(cases) AS c,
           SUM(CASE WHEN cases IS NOT NULL AND death_count IS NOT NULL THEN cases - death_count END) AS s
    FROM clean GROUP BY 1, 2
)
SELECT incident_year, procedure_condition, CAST(c AS BIGINT) AS total_cases, CAST(s AS BIGINT) AS survivors,
       CASE WHEN c <> 0 THEN CAST(CAST(sign(s) * sign(c) * ((CAST(20000 AS HUGEINT) * abs(s) + abs(c)) // (2 * abs(c))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(30, 2)) END AS pct_survivors
FROM sums

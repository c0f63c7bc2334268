-- Deaths, cases and death percentage per condition.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
), sums AS (
    SELECT procedure_condition, SUM(death_count) AS d, SUM(cases) AS c FROM clean GROUP BY procedure_condition
)
SELECT procedure_condition, CAST(d AS BIGINT) AS death_total, CAST(c AS BIGINT) AS cases, CASE WHEN c <> 0 THEN CAST(CAST(sign(d) * sign(c) * ((CAST(20000 AS HUGEINT) * abs(d) + abs(c)) // (2 * abs(c))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(30, 2)) END AS pct_share_to_cases
FROM sums

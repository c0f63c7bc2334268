-- Hospital rows without summary or county-less rows; typed id, NULL for 'None'.
WITH clean AS (
    SELECT incident_year, county, hospital,
           CAST(CASE WHEN oshpdid = 'None' THEN NULL ELSE oshpdid END AS INTEGER) AS hospital_id,
           procedure_condition, adjusted_mortality_rate, death_count, cases, hospital_ratings,
           CASE WHEN longitude = 'None' THEN NULL ELSE longitude END AS longitude,
           CASE WHEN latitude = 'None' THEN NULL ELSE latitude END AS latitude
    FROM hospital_outcomes
    WHERE county IS NOT NULL AND county <> 'AAAA'
)
SELECT * FROM clean

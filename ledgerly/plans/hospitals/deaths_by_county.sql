-- Deaths per county over the clean rows.
SELECT county, CAST(SUM(death_count) AS BIGINT) AS total
FROM hospital_outcomes
WHERE county IS NOT NULL AND county <> 'AAAA'
GROUP BY county

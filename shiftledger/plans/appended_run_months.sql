-- Months the append job wrote more than once.
WITH per_key AS (
    SELECT year, month, branch_id, COUNT(*) AS copies
    FROM effectivity_appended
    GROUP BY year, month, branch_id
)
SELECT year, month, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS keys, MAX(copies) AS max_copies,
    MAX(copies) > 1 AS repeated
FROM per_key
GROUP BY year, month

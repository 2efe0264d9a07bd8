-- Every disagreement between the two result tables.
WITH a AS (SELECT DISTINCT * FROM effectivity_appended)
SELECT s.year, s.month, s.branch_id, s.salary_per_hour AS snapshot_rate, a.salary_per_hour AS appended_rate,
    'changed' AS status
FROM effectivity_snapshot s
JOIN a ON s.year = a.year AND s.month = a.month AND s.branch_id IS NOT DISTINCT FROM a.branch_id
WHERE s.salary_per_hour IS DISTINCT FROM a.salary_per_hour
UNION ALL
SELECT s.year, s.month, s.branch_id, s.salary_per_hour, NULL, 'missing_in_appended'
FROM effectivity_snapshot s
WHERE NOT EXISTS (
    SELECT 1 FROM a
    WHERE s.year = a.year AND s.month = a.month AND s.branch_id IS NOT DISTINCT FROM a.branch_id
)
UNION ALL
SELECT a.year, a.month, a.branch_id, NULL, a.salary_per_hour, 'missing_in_snapshot'
FROM a
WHERE NOT EXISTS (
    SELECT 1 FROM effectivity_snapshot s
    WHERE s.year = a.year AND s.month = a.month AND s.branch_id IS NOT DISTINCT FROM a.branch_id
)

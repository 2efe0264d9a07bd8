-- The append target reduced to one row per key.
SELECT year, month, branch_id,
    CASE WHEN COUNT(DISTINCT salary_per_hour) > 1 THEN NULL ELSE MIN(salary_per_hour) END AS salary_per_hour,
    COUNT(*) AS copies,
    COUNT(DISTINCT salary_per_hour) > 1 AS conflicting
FROM effectivity_appended
GROUP BY year, month, branch_id

-- All keys of either result table and where they occur.
WITH keys AS (
    SELECT year, month, branch_id FROM effectivity_snapshot
    UNION
    SELECT year, month, branch_id FROM effectivity_appended
)
SELECT k.year, k.month, k.branch_id,
    EXISTS (SELECT 1 FROM effectivity_snapshot s WHERE s.year = k.year AND s.month = k.month
            AND s.branch_id IS NOT DISTINCT FROM k.branch_id) AS in_snapshot,
    EXISTS (SELECT 1 FROM effectivity_appended a WHERE a.year = k.year AND a.month = k.month
            AND a.branch_id IS NOT DISTINCT FROM k.branch_id) AS in_appended
FROM keys k

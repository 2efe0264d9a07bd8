-- Pairs of a snapshot row and an appended row of one branch-month that state different rates.
SELECT count(*) FILTER (kept.salary_per_hour <> added.salary_per_hour) AS mismatches
FROM effectivity_snapshot AS kept
JOIN effectivity_appended AS added USING (year, month, branch_id)

-- Rows 21 to 30 of the append target in display order.
SELECT year, month, branch_id, salary_per_hour
FROM effectivity_appended
ORDER BY year NULLS FIRST,
    list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
        'October', 'November', 'December'], month) NULLS FIRST,
    branch_id NULLS FIRST,
    salary_per_hour NULLS FIRST
LIMIT 10 OFFSET 20

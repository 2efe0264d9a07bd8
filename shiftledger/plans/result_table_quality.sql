-- Suspicious values in both result tables.
SELECT 'effectivity_snapshot' AS table_name, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE branch_id IS NULL) AS null_branch,
    COUNT(*) FILTER (WHERE salary_per_hour IS NULL) AS null_rate,
    COUNT(*) FILTER (WHERE isinf(salary_per_hour)) AS infinite,
    COUNT(*) FILTER (WHERE isnan(salary_per_hour)) AS nan,
    COUNT(*) FILTER (WHERE salary_per_hour = 0) AS zero_rate,
    COUNT(*) FILTER (WHERE salary_per_hour < 0 AND NOT isinf(salary_per_hour)) AS negative_rate,
    COUNT(*) FILTER (WHERE month IS NULL OR month NOT IN ('January', 'February', 'March', 'April', 'May', 'June',
        'July', 'August', 'September', 'October', 'November', 'December')) AS bad_month,
    COUNT(*) FILTER (WHERE year IS NULL OR NOT regexp_full_match(year, '[0-9]{4}')) AS bad_year
FROM effectivity_snapshot
UNION ALL
SELECT 'effectivity_appended' AS table_name, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE branch_id IS NULL) AS null_branch,
    COUNT(*) FILTER (WHERE salary_per_hour IS NULL) AS null_rate,
    COUNT(*) FILTER (WHERE isinf(salary_per_hour)) AS infinite,
    COUNT(*) FILTER (WHERE isnan(salary_per_hour)) AS nan,
    COUNT(*) FILTER (WHERE salary_per_hour = 0) AS zero_rate,
    COUNT(*) FILTER (WHERE salary_per_hour < 0 AND NOT isinf(salary_per_hour)) AS negative_rate,
    COUNT(*) FILTER (WHERE month IS NULL OR month NOT IN ('January', 'February', 'March', 'April', 'May', 'June',
        'July', 'August', 'September', 'October', 'November', 'December')) AS bad_month,
    COUNT(*) FILTER (WHERE year IS NULL OR NOT regexp_full_match(year, '[0-9]{4}')) AS bad_year
FROM effectivity_appended

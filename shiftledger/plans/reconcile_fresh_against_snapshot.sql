-- Disagreements between freshly computed rates and the snapshot table.
WITH clean AS (
    SELECT DISTINCT
        employee_id,
        date,
        CAST(split_part(checkin, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(checkin, ':', 2) AS INTEGER) * 60
            + CAST(split_part(checkin, ':', 3) AS INTEGER) AS checkin_seconds,
        CAST(split_part(checkout, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(checkout, ':', 2) AS INTEGER) * 60
            + CAST(split_part(checkout, ':', 3) AS INTEGER) AS checkout_seconds
    FROM timesheets
    WHERE checkin IS NOT NULL AND checkout IS NOT NULL
),
mean_salary AS (
    SELECT employee_id, CAST(CAST(SUM(salary) AS HUGEINT) // COUNT(*) AS BIGINT) AS salary
    FROM employees
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
),
resolved AS (
    SELECT DISTINCT
        e.employee_id,
        e.branch_id,
        CASE WHEN e.employee_id IS NULL THEN e.salary ELSE m.salary END AS salary,
        e.join_date,
        e.resign_date
    FROM employees e
    LEFT JOIN mean_salary m ON e.employee_id = m.employee_id
),
employee_month AS (
    SELECT
        date_trunc('month', c.date) AS month_start,
        r.branch_id,
        c.employee_id,
        r.salary,
        SUM(abs(c.checkout_seconds - c.checkin_seconds)) AS seconds
    FROM clean c
    LEFT JOIN resolved r ON c.employee_id = r.employee_id
    GROUP BY 1, 2, 3, 4
),
rates AS (
    SELECT month_start, branch_id,
        CASE
        WHEN s IS NULL OR t = 0 THEN NULL
        ELSE CAST((720000 * CAST(s AS HUGEINT) + t) // (2 * t) AS DOUBLE) / 100
    END AS salary_per_hour
    FROM (
        SELECT month_start, branch_id, SUM(salary) AS s, SUM(seconds) AS t
        FROM employee_month
        GROUP BY month_start, branch_id
    ) AS sums
),
fresh AS (
    SELECT CAST(year(month_start) AS VARCHAR) AS year, strftime(month_start, '%B') AS month, branch_id, salary_per_hour FROM rates
)
SELECT f.year, f.month, f.branch_id, f.salary_per_hour AS fresh_rate, s.salary_per_hour AS snapshot_rate,
    'changed' AS status
FROM fresh f
JOIN effectivity_snapshot s ON f.year = s.year AND f.month = s.month AND f.branch_id IS NOT DISTINCT FROM s.branch_id
WHERE f.salary_per_hour IS DISTINCT FROM s.salary_per_hour
UNION ALL
SELECT f.year, f.month, f.branch_id, f.salary_per_hour, NULL, 'missing_in_snapshot'
FROM fresh f
WHERE NOT EXISTS (
    SELECT 1 FROM effectivity_snapshot s
    WHERE f.year = s.year AND f.month = s.month AND f.branch_id IS NOT DISTINCT FROM s.branch_id
)
UNION ALL
SELECT s.year, s.month, s.branch_id, NULL, s.salary_per_hour, 'missing_in_fresh'
FROM effectivity_snapshot s
WHERE NOT EXISTS (
    SELECT 1 FROM fresh f
    WHERE f.year = s.year AND f.month = s.month AND f.branch_id IS NOT DISTINCT FROM s.branch_id
)

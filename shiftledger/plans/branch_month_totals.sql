-- Salary total, seconds total and paid employees per branch-month.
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
)
SELECT CAST(year(month_start) AS VARCHAR) AS year, strftime(month_start, '%B') AS month, branch_id,
    CAST(SUM(salary) AS BIGINT) AS salary_total,
    CAST(SUM(seconds) AS BIGINT) AS seconds_total,
    COUNT(*) AS employees
FROM employee_month
GROUP BY month_start, branch_id

-- The hourly rate beside the rates under other rules; shared time is found between neighbouring punches of a day.
WITH clean AS (
    SELECT
        employee_id,
        date,
        CAST(split_part(checkin, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(checkin, ':', 2) AS INTEGER) * 60
            + CAST(split_part(checkin, ':', 3) AS INTEGER) AS checkin_seconds,
        CAST(split_part(checkout, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(checkout, ':', 2) AS INTEGER) * 60
            + CAST(split_part(checkout, ':', 3) AS INTEGER) AS checkout_seconds,
        COUNT(*) AS copies
    FROM timesheets
    WHERE checkin IS NOT NULL AND checkout IS NOT NULL
    GROUP BY ALL
),
points AS (
    SELECT employee_id, date, unnest([checkin_seconds, checkout_seconds]) AS p FROM clean
),
pieces AS (
    SELECT employee_id, date, p, LEAD(p) OVER (PARTITION BY employee_id, date ORDER BY p) AS q
    FROM (SELECT DISTINCT * FROM points)
),
present AS (
    SELECT employee_id, date_trunc('month', date) AS month_start, SUM(q - p) AS presence
    FROM pieces x
    WHERE EXISTS (
        SELECT 1 FROM clean c
        WHERE c.employee_id = x.employee_id AND c.date = x.date
            AND least(checkin_seconds, checkout_seconds) <= x.p AND greatest(checkin_seconds, checkout_seconds) >= x.q
    )
    GROUP BY 1, 2
),
worked AS (
    SELECT employee_id, date_trunc('month', date) AS month_start,
        SUM(abs(checkout_seconds - checkin_seconds)) AS seconds,
        SUM(copies * abs(checkout_seconds - checkin_seconds)) AS repeats,
        SUM((checkout_seconds - checkin_seconds + 86400) % 86400) AS overnight
    FROM clean
    GROUP BY 1, 2
),
mean_salary AS (
    SELECT employee_id, CAST(CAST(SUM(salary) AS HUGEINT) // COUNT(*) AS BIGINT) AS salary,
        MIN(salary) AS lowest, MAX(salary) AS highest
    FROM employees
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
),
resolved AS (
    SELECT DISTINCT e.employee_id, e.branch_id, m.salary, m.lowest, m.highest, e.join_date, e.resign_date
    FROM employees e
    JOIN mean_salary m ON e.employee_id = m.employee_id
),
employee_month AS (
    SELECT w.month_start, r.branch_id, w.employee_id, r.salary, r.lowest, r.highest,
        SUM(seconds) AS seconds, SUM(repeats) AS repeats, SUM(overnight) AS overnight, SUM(coalesce(presence, 0)) AS presence
    FROM worked w
    LEFT JOIN present p ON p.employee_id = w.employee_id AND p.month_start = w.month_start
    LEFT JOIN resolved r ON r.employee_id = w.employee_id
    GROUP BY 1, 2, 3, 4, 5, 6
),
sums AS (
    SELECT month_start, branch_id, SUM(salary) AS s, SUM(lowest) AS lowest, SUM(highest) AS highest,
        SUM(seconds) AS t, SUM(repeats) AS repeats, SUM(overnight) AS overnight, SUM(presence) AS presence
    FROM employee_month
    GROUP BY 1, 2
)
SELECT
    CAST(year(month_start) AS VARCHAR) AS year,
    strftime(month_start, '%B') AS month,
    branch_id,
    CASE WHEN s IS NULL OR t = 0 THEN NULL ELSE CAST((720000 * CAST(s AS HUGEINT) + t) // (2 * t) AS DOUBLE) / 100 END AS salary_per_hour,
    CASE WHEN s IS NULL OR overnight = 0 THEN NULL ELSE CAST((720000 * CAST(s AS HUGEINT) + overnight) // (2 * overnight) AS DOUBLE) / 100 END AS overnight_rate,
    CASE WHEN s IS NULL OR repeats = 0 THEN NULL ELSE CAST((720000 * CAST(s AS HUGEINT) + repeats) // (2 * repeats) AS DOUBLE) / 100 END AS repeats_rate,
    CASE WHEN s IS NULL OR presence = 0 THEN NULL ELSE CAST((720000 * CAST(s AS HUGEINT) + presence) // (2 * presence) AS DOUBLE) / 100 END AS presence_rate,
    CASE WHEN lowest IS NULL OR t = 0 THEN NULL ELSE CAST((720000 * CAST(lowest AS HUGEINT) + t) // (2 * t) AS DOUBLE) / 100 END AS lowest_salary_rate,
    CASE WHEN highest IS NULL OR t = 0 THEN NULL ELSE CAST((720000 * CAST(highest AS HUGEINT) + t) // (2 * t) AS DOUBLE) / 100 END AS highest_salary_rate
FROM sums

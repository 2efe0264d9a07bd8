-- Hourly rates by the employee record valid on each day, looked up day by day.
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
months AS (SELECT DISTINCT date_trunc('month', date) AS month_start FROM clean),
days AS (
    SELECT month_start, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS date FROM months
),
valid AS (
    SELECT d.month_start, d.date, e.employee_id, e.join_date, e.branch_id, e.salary,
        MAX(e.join_date) OVER (PARTITION BY d.date, e.employee_id) AS latest
    FROM days d
    JOIN employees e ON e.join_date <= d.date AND (e.resign_date IS NULL OR e.resign_date >= d.date)
    WHERE e.employee_id IS NOT NULL
),
terms AS (
    SELECT month_start, date, employee_id, MIN(branch_id) AS branch_id, SUM(salary) // COUNT(*) AS salary
    FROM valid
    WHERE join_date = latest
    GROUP BY 1, 2, 3
),
worked AS (
    SELECT date_trunc('month', c.date) AS month_start, t.branch_id, c.employee_id,
        SUM(abs(c.checkout_seconds - c.checkin_seconds)) AS seconds
    FROM clean c
    LEFT JOIN terms t ON t.employee_id = c.employee_id AND t.date = c.date
    GROUP BY 1, 2, 3
),
due AS (SELECT month_start, branch_id, employee_id, SUM(salary) AS salary_days FROM terms GROUP BY 1, 2, 3),
sums AS (
    SELECT w.month_start, w.branch_id, day(last_day(w.month_start)) AS days, SUM(w.seconds) AS seconds, SUM(d.salary_days) AS s
    FROM worked w
    LEFT JOIN due d ON d.month_start = w.month_start AND d.branch_id = w.branch_id AND d.employee_id = w.employee_id
    GROUP BY 1, 2
)
SELECT
    CAST(year(month_start) AS VARCHAR) AS year,
    strftime(month_start, '%B') AS month,
    branch_id,
    CAST(seconds AS BIGINT) AS seconds,
    CAST((200 * CAST(s AS HUGEINT) + days) // (2 * days) AS DOUBLE) / 100 AS salary_due,
    CASE WHEN s IS NULL OR (days * seconds) = 0 THEN NULL ELSE CAST((720000 * CAST(s AS HUGEINT) + (days * seconds)) // (2 * (days * seconds)) AS DOUBLE) / 100 END AS salary_per_hour
FROM sums

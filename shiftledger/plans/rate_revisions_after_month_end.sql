-- The rate of each branch-month over the rows received by the month's end beside the rate over all rows.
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
        MIN(received_on) AS received_on
    FROM timesheet_feed
    WHERE checkin IS NOT NULL AND checkout IS NOT NULL
    GROUP BY ALL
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
known_month AS (
    SELECT date_trunc('month', c.date) AS month_start, r.branch_id, c.employee_id, r.salary,
        SUM(abs(c.checkout_seconds - c.checkin_seconds)) AS seconds
    FROM clean c
    LEFT JOIN resolved r ON c.employee_id = r.employee_id
    WHERE c.received_on <= last_day(c.date)
    GROUP BY 1, 2, 3, 4
),
known AS (SELECT month_start, branch_id, SUM(salary) AS s, SUM(seconds) AS t FROM known_month GROUP BY 1, 2),
all_month AS (
    SELECT date_trunc('month', c.date) AS month_start, r.branch_id, c.employee_id, r.salary,
        SUM(abs(c.checkout_seconds - c.checkin_seconds)) AS seconds,
        COUNT(DISTINCT (c.date, c.checkin_seconds, c.checkout_seconds)) FILTER (WHERE c.received_on > last_day(c.date)) AS late
    FROM clean c
    LEFT JOIN resolved r ON c.employee_id = r.employee_id
    GROUP BY 1, 2, 3, 4
),
final AS (SELECT month_start, branch_id, SUM(salary) AS s, SUM(seconds) AS t, SUM(late) AS late FROM all_month GROUP BY 1, 2)
SELECT
    CAST(year(f.month_start) AS VARCHAR) AS year,
    strftime(f.month_start, '%B') AS month,
    f.branch_id,
    CASE WHEN k.s IS NULL OR k.t = 0 THEN NULL ELSE CAST((720000 * CAST(k.s AS HUGEINT) + k.t) // (2 * k.t) AS DOUBLE) / 100 END AS month_end_rate,
    CASE WHEN f.s IS NULL OR f.t = 0 THEN NULL ELSE CAST((720000 * CAST(f.s AS HUGEINT) + f.t) // (2 * f.t) AS DOUBLE) / 100 END AS final_rate,
    CAST(f.late AS BIGINT) AS late_shifts
FROM final f
LEFT JOIN known k ON k.month_start = f.month_start AND k.branch_id IS NOT DISTINCT FROM f.branch_id

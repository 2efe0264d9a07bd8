-- Employees with shifts outside all their stated employment periods.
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
flagged AS (
    SELECT c.employee_id, c.date,
        NOT EXISTS (
            SELECT 1 FROM employees e
            WHERE e.employee_id = c.employee_id AND c.date >= e.join_date
              AND (e.resign_date IS NULL OR c.date <= e.resign_date)
        ) AS outside,
        c.date < (SELECT MIN(join_date) FROM employees e WHERE e.employee_id = c.employee_id) AS early
    FROM clean c
    WHERE EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = c.employee_id)
)
SELECT employee_id,
    COUNT(*) FILTER (WHERE outside) AS outside_shifts,
    COUNT(*) FILTER (WHERE outside AND early) AS before_first_join,
    COUNT(*) AS shifts
FROM flagged
GROUP BY employee_id
HAVING COUNT(*) FILTER (WHERE outside) > 0

-- Reversed shifts with the employee's first check-in on the next day.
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
evidence AS (
    SELECT c.*, (
        SELECT MIN(n.checkin_seconds) FROM clean n WHERE n.employee_id = c.employee_id AND n.date = c.date + 1
    ) AS next_checkin_seconds
    FROM clean c
    WHERE c.checkout_seconds < c.checkin_seconds
)
SELECT employee_id, date, checkin_seconds, checkout_seconds, next_checkin_seconds, next_checkin_seconds < checkout_seconds AS overnight_ruled_out
FROM evidence

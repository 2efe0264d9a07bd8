-- Employee 900000's clean shifts from 2020-01-07 to 2020-01-12, flagging reversed pairs.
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
)
SELECT employee_id, date,
    printf('%02d:%02d:%02d', checkin_seconds // 3600, (checkin_seconds // 60) % 60, checkin_seconds % 60) AS checkin,
    printf('%02d:%02d:%02d', checkout_seconds // 3600, (checkout_seconds // 60) % 60, checkout_seconds % 60) AS checkout,
    checkout_seconds < checkin_seconds AS is_over_day
FROM clean
WHERE employee_id = '900000' AND date BETWEEN DATE '2020-01-07' AND DATE '2020-01-12'
ORDER BY employee_id, date

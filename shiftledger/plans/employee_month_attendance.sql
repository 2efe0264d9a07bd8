-- Attendance summary per employee and calendar month.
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
raw AS (
    SELECT employee_id, date_trunc('month', date) AS month_start, COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE checkin IS NULL OR checkout IS NULL) AS missing_punch_rows
    FROM timesheets
    GROUP BY 1, 2
),
shifts AS (
    SELECT employee_id, date_trunc('month', date) AS month_start,
        COUNT(*) AS clean_shifts,
        COUNT(DISTINCT date) AS work_days,
        SUM(abs(checkout_seconds - checkin_seconds)) AS seconds,
        COUNT(*) FILTER (WHERE checkout_seconds < checkin_seconds) AS reversed_shifts,
        COUNT(*) FILTER (WHERE checkout_seconds = checkin_seconds) AS zero_length_shifts
    FROM clean
    GROUP BY 1, 2
)
SELECT
    CAST(year(r.month_start) AS VARCHAR) AS year,
    strftime(r.month_start, '%B') AS month,
    r.employee_id,
    r.rows,
    r.missing_punch_rows,
    CAST(coalesce(s.clean_shifts, 0) AS BIGINT) AS clean_shifts,
    CAST(coalesce(s.work_days, 0) AS BIGINT) AS work_days,
    CAST(coalesce(s.seconds, 0) AS BIGINT) AS seconds,
    CAST(coalesce(s.reversed_shifts, 0) AS BIGINT) AS reversed_shifts,
    CAST(coalesce(s.zero_length_shifts, 0) AS BIGINT) AS zero_length_shifts
FROM raw r
LEFT JOIN shifts s ON r.employee_id = s.employee_id AND r.month_start = s.month_start

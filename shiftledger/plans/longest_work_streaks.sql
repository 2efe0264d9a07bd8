-- Each employee's longest run of consecutive work days.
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
days AS (SELECT DISTINCT employee_id, date FROM clean),
runs AS (
    SELECT employee_id, date,
        date - CAST(ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY date) AS INTEGER) AS run
    FROM days
),
lengths AS (
    SELECT employee_id, run, COUNT(*) AS n, MIN(date) AS first_day
    FROM runs
    GROUP BY employee_id, run
)
SELECT employee_id,
    CAST(MAX(n) AS INTEGER) AS streak_days,
    arg_min(first_day, (-n, first_day)) AS streak_start,
    CAST(SUM(n) AS BIGINT) AS work_days
FROM lengths
GROUP BY employee_id

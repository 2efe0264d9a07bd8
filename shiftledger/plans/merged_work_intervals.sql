-- Clean shifts per employee and day merged into maximal intervals.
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
intervals AS (
    SELECT employee_id, date, checkin_seconds, checkout_seconds,
        least(checkin_seconds, checkout_seconds) AS s,
        greatest(checkin_seconds, checkout_seconds) AS e
    FROM clean
),
marked AS (
    SELECT *,
        CASE WHEN s > MAX(e) OVER (PARTITION BY employee_id, date ORDER BY s, e
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  OR ROW_NUMBER() OVER (PARTITION BY employee_id, date ORDER BY s, e) = 1
             THEN 1 ELSE 0 END AS opens
    FROM intervals
),
numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY employee_id, date ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
)
SELECT employee_id, date, CAST(MIN(s) AS INTEGER) AS start_seconds, CAST(MAX(e) AS INTEGER) AS end_seconds,
    COUNT(*) AS shifts
FROM numbered
GROUP BY employee_id, date, island

-- Distinct punch texts, their validity, seconds and uses.
WITH punches AS (
    SELECT checkin AS punch FROM timesheets WHERE checkin IS NOT NULL
    UNION ALL
    SELECT checkout FROM timesheets WHERE checkout IS NOT NULL
),
counted AS (
    SELECT punch, COUNT(*) AS uses,
        regexp_full_match(punch, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS valid
    FROM punches
    GROUP BY punch
)
SELECT punch, valid,
    CASE WHEN valid THEN CAST(split_part(punch, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(punch, ':', 2) AS INTEGER) * 60
            + CAST(split_part(punch, ':', 3) AS INTEGER) END AS seconds,
    uses
FROM counted

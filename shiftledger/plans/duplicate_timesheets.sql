-- Shifts recorded more than once, whatever their timesheet ids.
WITH parsed AS (
    SELECT employee_id, date,
        CAST(split_part(checkin, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(checkin, ':', 2) AS INTEGER) * 60
            + CAST(split_part(checkin, ':', 3) AS INTEGER) AS cin,
        CAST(split_part(checkout, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(checkout, ':', 2) AS INTEGER) * 60
            + CAST(split_part(checkout, ':', 3) AS INTEGER) AS cout
    FROM timesheets
)
SELECT employee_id, date,
    CASE WHEN cin IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', cin // 3600, (cin // 60) % 60, cin % 60) END AS checkin,
    CASE WHEN cout IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', cout // 3600, (cout // 60) % 60, cout % 60) END AS checkout,
    COUNT(*) AS rows
FROM parsed
GROUP BY employee_id, date, cin, cout
HAVING COUNT(*) > 1

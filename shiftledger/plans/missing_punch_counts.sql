-- Monthly counts of rows lacking a punch.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE checkin IS NULL AND checkout IS NOT NULL) AS no_checkin,
    COUNT(*) FILTER (WHERE checkout IS NULL AND checkin IS NOT NULL) AS no_checkout,
    COUNT(*) FILTER (WHERE checkin IS NULL AND checkout IS NULL) AS no_punch
FROM timesheets
GROUP BY 1, 2

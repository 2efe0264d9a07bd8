-- Timesheet ids stored more than once and whether the copies are identical.
SELECT timesheet_id, COUNT(*) AS copies,
    COUNT(DISTINCT (employee_id, date, checkin, checkout)) = 1 AS identical
FROM timesheets
GROUP BY timesheet_id
HAVING COUNT(*) > 1

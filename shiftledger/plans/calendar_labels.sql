-- Year and month labels of every shift date.
SELECT DISTINCT date, CAST(year(date) AS VARCHAR) AS year, CAST(month(date) AS VARCHAR) AS month_number,
    strftime(date, '%B') AS month
FROM timesheets

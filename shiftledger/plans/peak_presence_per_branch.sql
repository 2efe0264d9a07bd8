-- Employees present in each branch and day, counted between neighbouring punches.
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
placed AS (
    SELECT DISTINCT e.branch_id, c.employee_id, c.date,
        least(checkin_seconds, checkout_seconds) AS s, greatest(checkin_seconds, checkout_seconds) AS e
    FROM clean c
    LEFT JOIN (SELECT DISTINCT employee_id, branch_id FROM employees WHERE employee_id IS NOT NULL) e ON e.employee_id = c.employee_id
    WHERE checkin_seconds <> checkout_seconds
),
points AS (SELECT DISTINCT branch_id, date, unnest([s, e]) AS p FROM placed),
pieces AS (SELECT branch_id, date, p, LEAD(p) OVER (PARTITION BY branch_id, date ORDER BY p) AS q FROM points),
counted AS (
    SELECT x.branch_id, x.date, x.p, x.q, COUNT(DISTINCT y.employee_id) AS present
    FROM pieces x
    JOIN placed y ON y.branch_id IS NOT DISTINCT FROM x.branch_id AND y.date = x.date AND y.s <= x.p AND y.e >= x.q
    GROUP BY 1, 2, 3, 4
),
highest AS (SELECT branch_id, date, MAX(present) AS peak FROM counted GROUP BY 1, 2),
people AS (SELECT branch_id, date, COUNT(DISTINCT employee_id) AS employees FROM placed GROUP BY 1, 2)
SELECT h.branch_id, h.date, ANY_VALUE(n.employees) AS employees, h.peak, MIN(c.p) AS peak_start, CAST(SUM(c.q - c.p) AS INTEGER) AS peak_seconds
FROM highest h
JOIN counted c ON c.branch_id IS NOT DISTINCT FROM h.branch_id AND c.date = h.date AND c.present = h.peak
JOIN people n ON n.branch_id IS NOT DISTINCT FROM h.branch_id AND n.date = h.date
GROUP BY h.branch_id, h.date, h.peak

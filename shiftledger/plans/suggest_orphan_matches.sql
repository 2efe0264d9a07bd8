-- Known employees whose id agrees with an unknown one but for outer white space and leading zeros.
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
space AS (
    SELECT string_agg(chr(CAST(c AS INTEGER)), '') AS chars
    FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
        8232, 8233, 8239, 8287, 12288]) t(c)
),
known AS (
    SELECT DISTINCT employee_id, ltrim(trim(employee_id, (SELECT chars FROM space)), '0') AS canonical
    FROM employees
    WHERE employee_id IS NOT NULL
),
orphans AS (
    SELECT DISTINCT employee_id, ltrim(trim(employee_id, (SELECT chars FROM space)), '0') AS canonical
    FROM timesheets
    WHERE employee_id NOT IN (SELECT employee_id FROM known)
)
SELECT
    o.employee_id,
    k.employee_id AS suggested_id,
    COUNT(*) OVER (PARTITION BY o.employee_id) AS candidates,
    (SELECT COUNT(*) FROM clean c WHERE c.employee_id = o.employee_id) AS clean_shifts,
    (
        SELECT COUNT(*) FROM (
            SELECT date, checkin_seconds, checkout_seconds FROM clean c WHERE c.employee_id = o.employee_id
            EXCEPT
            SELECT date, checkin_seconds, checkout_seconds FROM clean c WHERE c.employee_id = k.employee_id
        )
    ) AS new_shifts
FROM orphans o
JOIN known k ON k.canonical = o.canonical AND k.canonical <> ''

-- NULL counts of the employees columns against the required ones.
SELECT c AS "column", n AS nulls, r AS required, NOT (r AND n > 0) AS ok
FROM (
    SELECT 'employee_id' AS c, COUNT(*) FILTER (WHERE employee_id IS NULL) AS n, false AS r FROM employees
    UNION ALL SELECT 'branch_id', COUNT(*) FILTER (WHERE branch_id IS NULL), true FROM employees
    UNION ALL SELECT 'salary', COUNT(*) FILTER (WHERE salary IS NULL), true FROM employees
    UNION ALL SELECT 'join_date', COUNT(*) FILTER (WHERE join_date IS NULL), true FROM employees
    UNION ALL SELECT 'resign_date', COUNT(*) FILTER (WHERE resign_date IS NULL), false FROM employees
) AS counts

-- One salary per employee id.
WITH mean_salary AS (
    SELECT employee_id, CAST(CAST(SUM(salary) AS HUGEINT) // COUNT(*) AS BIGINT) AS salary
    FROM employees
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
),
resolved AS (
    SELECT DISTINCT
        e.employee_id,
        e.branch_id,
        CASE WHEN e.employee_id IS NULL THEN e.salary ELSE m.salary END AS salary,
        e.join_date,
        e.resign_date
    FROM employees e
    LEFT JOIN mean_salary m ON e.employee_id = m.employee_id
)
SELECT * FROM resolved

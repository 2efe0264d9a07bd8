-- How the records of repeated employee ids disagree.
SELECT employee_id, COUNT(*) AS records,
    COUNT(DISTINCT branch_id) AS branches,
    COUNT(DISTINCT join_date) AS join_dates,
    COUNT(DISTINCT resign_date) + MAX(CASE WHEN resign_date IS NULL THEN 1 ELSE 0 END) AS resign_dates,
    COUNT(DISTINCT salary) AS salaries,
    MIN(salary) AS min_salary, MAX(salary) AS max_salary,
    CAST(CAST(SUM(salary) AS HUGEINT) // COUNT(*) AS BIGINT) AS resolved_salary
FROM employees
WHERE employee_id IS NOT NULL
GROUP BY employee_id
HAVING COUNT(*) > 1

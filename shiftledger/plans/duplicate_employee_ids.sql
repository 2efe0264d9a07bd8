-- Employee ids with more than one salary record.
SELECT employee_id, COUNT(*) AS records
FROM employees
GROUP BY employee_id
HAVING COUNT(*) > 1

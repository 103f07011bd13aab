WITH q AS (
  SELECT quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM salary_reports WHERE salary IS NOT NULL
), k AS (
  SELECT r.* FROM salary_reports r, q
  WHERE r.salary IS NULL OR q.q1 IS NULL OR r.salary BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
), coded AS (
  SELECT k.*, CAST(dense_rank() OVER (ORDER BY experience_level COLLATE "binary") - 1 AS INTEGER) AS experience_code,
         CAST(dense_rank() OVER (ORDER BY expertise_level COLLATE "binary") - 1 AS INTEGER) AS expertise_code FROM k
)
SELECT report_id, CASE WHEN salary_in_usd >= (SELECT quantile_cont(salary_in_usd, 0.5) FROM k) THEN 1 ELSE 0 END AS High_Salary FROM k

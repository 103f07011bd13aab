WITH q AS (
  SELECT quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM salary_reports WHERE salary IS NOT NULL
), k AS (
  SELECT r.* FROM salary_reports r, q
  WHERE r.salary IS NULL OR q.q1 IS NULL OR r.salary BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
), coded AS (
  SELECT k.*, CAST(dense_rank() OVER (ORDER BY experience_level COLLATE "binary") - 1 AS INTEGER) AS experience_code,
         CAST(dense_rank() OVER (ORDER BY expertise_level COLLATE "binary") - 1 AS INTEGER) AS expertise_code FROM k
)
SELECT * FROM (
SELECT 'report_id' AS column_name, (count(*) - count(report_id))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'work_year' AS column_name, (count(*) - count(work_year))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'job_title' AS column_name, (count(*) - count(job_title))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'employment_type' AS column_name, (count(*) - count(employment_type))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'experience_level' AS column_name, (count(*) - count(experience_level))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'expertise_level' AS column_name, (count(*) - count(expertise_level))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'salary' AS column_name, (count(*) - count(salary))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'salary_currency' AS column_name, (count(*) - count(salary_currency))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'salary_in_usd' AS column_name, (count(*) - count(salary_in_usd))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'employee_residence' AS column_name, (count(*) - count(employee_residence))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'company_location' AS column_name, (count(*) - count(company_location))::BIGINT AS missing FROM salary_reports
UNION ALL SELECT 'company_size' AS column_name, (count(*) - count(company_size))::BIGINT AS missing FROM salary_reports
)

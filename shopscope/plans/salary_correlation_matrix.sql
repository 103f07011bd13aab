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
SELECT 'work_year' AS column_a, 'work_year' AS column_b, CASE WHEN isnan(corr(CAST(work_year AS DOUBLE), CAST(work_year AS DOUBLE))) THEN NULL ELSE corr(CAST(work_year AS DOUBLE), CAST(work_year AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'work_year' AS column_a, 'salary' AS column_b, CASE WHEN isnan(corr(CAST(work_year AS DOUBLE), CAST(salary AS DOUBLE))) THEN NULL ELSE corr(CAST(work_year AS DOUBLE), CAST(salary AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'work_year' AS column_a, 'salary_in_usd' AS column_b, CASE WHEN isnan(corr(CAST(work_year AS DOUBLE), CAST(salary_in_usd AS DOUBLE))) THEN NULL ELSE corr(CAST(work_year AS DOUBLE), CAST(salary_in_usd AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'work_year' AS column_a, 'experience_code' AS column_b, CASE WHEN isnan(corr(CAST(work_year AS DOUBLE), CAST(experience_code AS DOUBLE))) THEN NULL ELSE corr(CAST(work_year AS DOUBLE), CAST(experience_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'work_year' AS column_a, 'expertise_code' AS column_b, CASE WHEN isnan(corr(CAST(work_year AS DOUBLE), CAST(expertise_code AS DOUBLE))) THEN NULL ELSE corr(CAST(work_year AS DOUBLE), CAST(expertise_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary' AS column_a, 'work_year' AS column_b, CASE WHEN isnan(corr(CAST(salary AS DOUBLE), CAST(work_year AS DOUBLE))) THEN NULL ELSE corr(CAST(salary AS DOUBLE), CAST(work_year AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary' AS column_a, 'salary' AS column_b, CASE WHEN isnan(corr(CAST(salary AS DOUBLE), CAST(salary AS DOUBLE))) THEN NULL ELSE corr(CAST(salary AS DOUBLE), CAST(salary AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary' AS column_a, 'salary_in_usd' AS column_b, CASE WHEN isnan(corr(CAST(salary AS DOUBLE), CAST(salary_in_usd AS DOUBLE))) THEN NULL ELSE corr(CAST(salary AS DOUBLE), CAST(salary_in_usd AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary' AS column_a, 'experience_code' AS column_b, CASE WHEN isnan(corr(CAST(salary AS DOUBLE), CAST(experience_code AS DOUBLE))) THEN NULL ELSE corr(CAST(salary AS DOUBLE), CAST(experience_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary' AS column_a, 'expertise_code' AS column_b, CASE WHEN isnan(corr(CAST(salary AS DOUBLE), CAST(expertise_code AS DOUBLE))) THEN NULL ELSE corr(CAST(salary AS DOUBLE), CAST(expertise_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary_in_usd' AS column_a, 'work_year' AS column_b, CASE WHEN isnan(corr(CAST(salary_in_usd AS DOUBLE), CAST(work_year AS DOUBLE))) THEN NULL ELSE corr(CAST(salary_in_usd AS DOUBLE), CAST(work_year AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary_in_usd' AS column_a, 'salary' AS column_b, CASE WHEN isnan(corr(CAST(salary_in_usd AS DOUBLE), CAST(salary AS DOUBLE))) THEN NULL ELSE corr(CAST(salary_in_usd AS DOUBLE), CAST(salary AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary_in_usd' AS column_a, 'salary_in_usd' AS column_b, CASE WHEN isnan(corr(CAST(salary_in_usd AS DOUBLE), CAST(salary_in_usd AS DOUBLE))) THEN NULL ELSE corr(CAST(salary_in_usd AS DOUBLE), CAST(salary_in_usd AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary_in_usd' AS column_a, 'experience_code' AS column_b, CASE WHEN isnan(corr(CAST(salary_in_usd AS DOUBLE), CAST(experience_code AS DOUBLE))) THEN NULL ELSE corr(CAST(salary_in_usd AS DOUBLE), CAST(experience_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'salary_in_usd' AS column_a, 'expertise_code' AS column_b, CASE WHEN isnan(corr(CAST(salary_in_usd AS DOUBLE), CAST(expertise_code AS DOUBLE))) THEN NULL ELSE corr(CAST(salary_in_usd AS DOUBLE), CAST(expertise_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'experience_code' AS column_a, 'work_year' AS column_b, CASE WHEN isnan(corr(CAST(experience_code AS DOUBLE), CAST(work_year AS DOUBLE))) THEN NULL ELSE corr(CAST(experience_code AS DOUBLE), CAST(work_year AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'experience_code' AS column_a, 'salary' AS column_b, CASE WHEN isnan(corr(CAST(experience_code AS DOUBLE), CAST(salary AS DOUBLE))) THEN NULL ELSE corr(CAST(experience_code AS DOUBLE), CAST(salary AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'experience_code' AS column_a, 'salary_in_usd' AS column_b, CASE WHEN isnan(corr(CAST(experience_code AS DOUBLE), CAST(salary_in_usd AS DOUBLE))) THEN NULL ELSE corr(CAST(experience_code AS DOUBLE), CAST(salary_in_usd AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'experience_code' AS column_a, 'experience_code' AS column_b, CASE WHEN isnan(corr(CAST(experience_code AS DOUBLE), CAST(experience_code AS DOUBLE))) THEN NULL ELSE corr(CAST(experience_code AS DOUBLE), CAST(experience_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'experience_code' AS column_a, 'expertise_code' AS column_b, CASE WHEN isnan(corr(CAST(experience_code AS DOUBLE), CAST(expertise_code AS DOUBLE))) THEN NULL ELSE corr(CAST(experience_code AS DOUBLE), CAST(expertise_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'expertise_code' AS column_a, 'work_year' AS column_b, CASE WHEN isnan(corr(CAST(expertise_code AS DOUBLE), CAST(work_year AS DOUBLE))) THEN NULL ELSE corr(CAST(expertise_code AS DOUBLE), CAST(work_year AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'expertise_code' AS column_a, 'salary' AS column_b, CASE WHEN isnan(corr(CAST(expertise_code AS DOUBLE), CAST(salary AS DOUBLE))) THEN NULL ELSE corr(CAST(expertise_code AS DOUBLE), CAST(salary AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'expertise_code' AS column_a, 'salary_in_usd' AS column_b, CASE WHEN isnan(corr(CAST(expertise_code AS DOUBLE), CAST(salary_in_usd AS DOUBLE))) THEN NULL ELSE corr(CAST(expertise_code AS DOUBLE), CAST(salary_in_usd AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'expertise_code' AS column_a, 'experience_code' AS column_b, CASE WHEN isnan(corr(CAST(expertise_code AS DOUBLE), CAST(experience_code AS DOUBLE))) THEN NULL ELSE corr(CAST(expertise_code AS DOUBLE), CAST(experience_code AS DOUBLE)) END AS correlation FROM coded
UNION ALL SELECT 'expertise_code' AS column_a, 'expertise_code' AS column_b, CASE WHEN isnan(corr(CAST(expertise_code AS DOUBLE), CAST(expertise_code AS DOUBLE))) THEN NULL ELSE corr(CAST(expertise_code AS DOUBLE), CAST(expertise_code AS DOUBLE)) END AS correlation FROM coded
)

WITH q AS (
  SELECT quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM salary_reports WHERE salary IS NOT NULL
), k AS (
  SELECT r.* FROM salary_reports r, q
  WHERE r.salary IS NULL OR q.q1 IS NULL OR r.salary BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
), coded AS (
  SELECT k.*, CAST(dense_rank() OVER (ORDER BY experience_level COLLATE "binary") - 1 AS INTEGER) AS experience_code,
         CAST(dense_rank() OVER (ORDER BY expertise_level COLLATE "binary") - 1 AS INTEGER) AS expertise_code FROM k
)
, l AS (UNPIVOT (SELECT CAST(work_year AS DOUBLE) AS work_year, CAST(salary AS DOUBLE) AS salary,
                         CAST(salary_in_usd AS DOUBLE) AS salary_in_usd FROM salary_reports)
           ON work_year, salary, salary_in_usd INTO NAME column_name VALUE x)
SELECT column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY column_name

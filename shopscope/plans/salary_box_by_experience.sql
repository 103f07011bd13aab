WITH q AS (
  SELECT quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM salary_reports WHERE salary IS NOT NULL
), k AS (
  SELECT r.* FROM salary_reports r, q
  WHERE r.salary IS NULL OR q.q1 IS NULL OR r.salary BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
), coded AS (
  SELECT k.*, CAST(dense_rank() OVER (ORDER BY experience_level COLLATE "binary") - 1 AS INTEGER) AS experience_code,
         CAST(dense_rank() OVER (ORDER BY expertise_level COLLATE "binary") - 1 AS INTEGER) AS expertise_code FROM k
)
, b AS (SELECT experience_level, quantile_cont(salary_in_usd, 0.25) AS q1, quantile_cont(salary_in_usd, 0.5) AS median,
                   quantile_cont(salary_in_usd, 0.75) AS q3 FROM k WHERE experience_level IS NOT NULL GROUP BY 1)
SELECT b.experience_level, count(*)::BIGINT AS rows, b.q1, b.median, b.q3,
       min(salary_in_usd) FILTER (WHERE salary_in_usd >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
       max(salary_in_usd) FILTER (WHERE salary_in_usd <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker,
       count(*) FILTER (WHERE salary_in_usd < b.q1 - 1.5 * (b.q3 - b.q1) OR salary_in_usd > b.q3 + 1.5 * (b.q3 - b.q1))::BIGINT AS outliers
FROM k JOIN b USING (experience_level) GROUP BY b.experience_level, b.q1, b.median, b.q3

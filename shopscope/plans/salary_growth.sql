WITH q AS (
  SELECT quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM salary_reports WHERE salary IS NOT NULL
), k AS (
  SELECT r.* FROM salary_reports r, q
  WHERE r.salary IS NULL OR q.q1 IS NULL OR r.salary BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
), m AS (
  SELECT work_year, experience_level, expertise_level, count(*)::BIGINT AS reports, median(salary_in_usd)::DOUBLE AS median_usd FROM k GROUP BY ALL
)
SELECT m.*, 100 * (m.median_usd - p.median_usd) / nullif(p.median_usd, 0) AS change_pct
FROM m LEFT JOIN m p ON p.work_year = m.work_year - 1 AND p.experience_level = m.experience_level AND p.expertise_level = m.expertise_level

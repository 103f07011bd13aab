WITH s AS (
  SELECT Revenue AS purchase, PageValues AS v FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY exported_at) = 1
), k AS (
  SELECT * FROM s WHERE purchase IS NOT NULL AND NOT isnan(v)
), b AS (
  SELECT purchase, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM k GROUP BY 1
)
SELECT purchase, count(*)::BIGINT AS sessions, q1, median, q3,
       least(q1, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
       greatest(q3, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM k JOIN b USING (purchase) GROUP BY purchase, q1, median, q3

WITH sc AS (
  SELECT * FROM session_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1
), ps AS (SELECT * FROM sc WHERE model_name <> 'Efficiency Multinomial')
, e AS (SELECT * FROM sc WHERE model_name = 'Efficiency Multinomial'),
c AS (SELECT c, (SELECT count(*) FROM e WHERE actual = c AND predicted = c) AS tp, (SELECT count(*) FROM e WHERE predicted = c) AS pp,
  (SELECT count(*) FROM e WHERE actual = c) AS sp FROM (VALUES (0), (1), (2)) v(c)),
m AS (SELECT c, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp::DOUBLE END AS pr, CASE WHEN sp = 0 THEN 0.0 ELSE tp / sp::DOUBLE END AS re, sp FROM c),
f AS (SELECT *, CASE WHEN pr + re = 0 THEN 0.0 ELSE 2 * pr * re / (pr + re) END AS f1 FROM m),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS hit FROM e)
SELECT CAST(c AS VARCHAR) AS class, pr AS precision, re AS recall, f1 AS f1_score, sp::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE hit / n::DOUBLE END, n::BIGINT FROM n
UNION ALL SELECT 'macro avg', avg(pr), avg(re), avg(f1), (SELECT n FROM n)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(pr * sp) / (SELECT n FROM n), sum(re * sp) / (SELECT n FROM n), sum(f1 * sp) / (SELECT n FROM n), (SELECT n FROM n)::BIGINT FROM f

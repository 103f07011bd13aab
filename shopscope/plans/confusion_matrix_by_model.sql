WITH sc AS (
  SELECT * FROM session_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1
), ps AS (SELECT * FROM sc WHERE model_name <> 'Efficiency Multinomial')
, cls AS (SELECT model_name, unnest(CASE WHEN model_name = 'Efficiency Multinomial' THEN [0, 1, 2] ELSE [0, 1] END)::BIGINT AS c
  FROM (SELECT DISTINCT model_name FROM sc))
SELECT a.model_name, a.c AS actual, p.c AS predicted,
  (SELECT count(*) FROM sc WHERE sc.model_name = a.model_name AND sc.actual = a.c AND sc.predicted = p.c)::BIGINT AS rows
FROM cls a JOIN cls p USING (model_name)

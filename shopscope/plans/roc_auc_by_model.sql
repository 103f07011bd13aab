WITH sc AS (
  SELECT * FROM session_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1
), ps AS (SELECT * FROM sc WHERE model_name <> 'Efficiency Multinomial')
, pos AS (SELECT * FROM ps WHERE probability IS NOT NULL AND actual = 1),
neg AS (SELECT * FROM ps WHERE probability IS NOT NULL AND actual <> 1),
pr AS (SELECT p.model_name, sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS s,
       count(*) AS pairs FROM pos p JOIN neg n USING (model_name) GROUP BY p.model_name)
SELECT m.model_name, pr.s / pr.pairs AS auc, (SELECT count(*) FROM ps x WHERE x.model_name = m.model_name AND x.probability IS NOT NULL)::BIGINT AS scored_rows
FROM (SELECT DISTINCT model_name FROM ps) m LEFT JOIN pr USING (model_name)

WITH sc AS (
  SELECT * FROM session_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1
), ps AS (SELECT * FROM sc WHERE model_name <> 'Efficiency Multinomial')
, t AS (SELECT model_name, count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual <> 1) AS N
  FROM ps WHERE probability IS NOT NULL GROUP BY model_name HAVING P > 0 AND N > 0),
d AS (SELECT model_name, probability, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
  FROM ps WHERE probability IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS i,
        lead(pos) OVER (PARTITION BY model_name ORDER BY probability DESC) AS npos,
        lead(neg) OVER (PARTITION BY model_name ORDER BY probability DESC) AS nneg
  FROM d WINDOW w AS (PARTITION BY model_name ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT * FROM r WHERE i = 1 OR npos IS NULL OR npos <> pos OR nneg <> neg)
SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT k.model_name, CAST(row_number() OVER (PARTITION BY k.model_name ORDER BY probability DESC) AS INTEGER), probability,
       fp / t.N::DOUBLE, tp / t.P::DOUBLE FROM k JOIN t USING (model_name)

WITH sc AS (
  SELECT * FROM session_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1
), ps AS (SELECT * FROM sc WHERE model_name <> 'Efficiency Multinomial')
, c AS (SELECT model_name, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
  count(*) FILTER (WHERE actual <> 1 AND predicted = 1) AS fp, count(*) FILTER (WHERE actual = 1 AND predicted <> 1) AS fn,
  count(*) FILTER (WHERE actual <> 1 AND predicted <> 1) AS tn FROM ps GROUP BY model_name),
m AS (SELECT model_name, (tp + tn) / (tp + fp + fn + tn)::DOUBLE AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall FROM c)
SELECT model_name, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score FROM m

WITH s AS (
  SELECT * REPLACE (
    CASE WHEN isnan(Administrative_Duration) THEN NULL ELSE Administrative_Duration END AS Administrative_Duration,
    CASE WHEN isnan(Informational_Duration) THEN NULL ELSE Informational_Duration END AS Informational_Duration,
    CASE WHEN isnan(ProductRelated_Duration) THEN NULL ELSE ProductRelated_Duration END AS ProductRelated_Duration,
    CASE WHEN isnan(BounceRates) THEN NULL ELSE BounceRates END AS BounceRates,
    CASE WHEN isnan(ExitRates) THEN NULL ELSE ExitRates END AS ExitRates,
    CASE WHEN isnan(PageValues) THEN NULL ELSE PageValues END AS PageValues,
    CASE WHEN isnan(SpecialDay) THEN NULL ELSE SpecialDay END AS SpecialDay)
  FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY exported_at) = 1
), months AS (
  SELECT * FROM (VALUES ('Jan', 1), ('Feb', 2), ('Mar', 3), ('Apr', 4), ('May', 5), ('June', 6),
                        ('Jul', 7), ('Aug', 8), ('Sep', 9), ('Oct', 10), ('Nov', 11), ('Dec', 12)) t(Month, month_rank)
), eff AS (
  SELECT *, CASE WHEN p_share > 0.5 AND Revenue THEN 2 WHEN p_share > 0.5 AND NOT Revenue THEN 1 ELSE 0 END AS category
  FROM (SELECT *, CASE WHEN tot = 0 THEN NULL ELSE ProductRelated_Duration / tot END AS p_share
        FROM (SELECT *, Administrative_Duration + Informational_Duration + ProductRelated_Duration AS tot FROM s))
)
SELECT category,
       CAST(nullif(count(*) FILTER (WHERE VisitorType = 'Returning_Visitor'), 0) AS BIGINT) AS returning_visitor,
       CAST(nullif(count(*) FILTER (WHERE VisitorType = 'New_Visitor'), 0) AS BIGINT) AS new_visitor,
       CAST(nullif(count(*) FILTER (WHERE VisitorType = 'Other'), 0) AS BIGINT) AS other
FROM eff GROUP BY category

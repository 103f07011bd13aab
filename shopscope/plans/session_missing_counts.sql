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
)
SELECT * FROM (
SELECT 'session_id' AS column_name, (count(*) - count(session_id))::BIGINT AS missing FROM s
UNION ALL SELECT 'visitor_id' AS column_name, (count(*) - count(visitor_id))::BIGINT AS missing FROM s
UNION ALL SELECT 'session_start' AS column_name, (count(*) - count(session_start))::BIGINT AS missing FROM s
UNION ALL SELECT 'exported_at' AS column_name, (count(*) - count(exported_at))::BIGINT AS missing FROM s
UNION ALL SELECT 'Administrative' AS column_name, (count(*) - count(Administrative))::BIGINT AS missing FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_name, (count(*) - count(Administrative_Duration))::BIGINT AS missing FROM s
UNION ALL SELECT 'Informational' AS column_name, (count(*) - count(Informational))::BIGINT AS missing FROM s
UNION ALL SELECT 'Informational_Duration' AS column_name, (count(*) - count(Informational_Duration))::BIGINT AS missing FROM s
UNION ALL SELECT 'ProductRelated' AS column_name, (count(*) - count(ProductRelated))::BIGINT AS missing FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_name, (count(*) - count(ProductRelated_Duration))::BIGINT AS missing FROM s
UNION ALL SELECT 'BounceRates' AS column_name, (count(*) - count(BounceRates))::BIGINT AS missing FROM s
UNION ALL SELECT 'ExitRates' AS column_name, (count(*) - count(ExitRates))::BIGINT AS missing FROM s
UNION ALL SELECT 'PageValues' AS column_name, (count(*) - count(PageValues))::BIGINT AS missing FROM s
UNION ALL SELECT 'SpecialDay' AS column_name, (count(*) - count(SpecialDay))::BIGINT AS missing FROM s
UNION ALL SELECT 'Month' AS column_name, (count(*) - count(Month))::BIGINT AS missing FROM s
UNION ALL SELECT 'OperatingSystems' AS column_name, (count(*) - count(OperatingSystems))::BIGINT AS missing FROM s
UNION ALL SELECT 'Browser' AS column_name, (count(*) - count(Browser))::BIGINT AS missing FROM s
UNION ALL SELECT 'Region' AS column_name, (count(*) - count(Region))::BIGINT AS missing FROM s
UNION ALL SELECT 'TrafficType' AS column_name, (count(*) - count(TrafficType))::BIGINT AS missing FROM s
UNION ALL SELECT 'VisitorType' AS column_name, (count(*) - count(VisitorType))::BIGINT AS missing FROM s
UNION ALL SELECT 'Weekend' AS column_name, (count(*) - count(Weekend))::BIGINT AS missing FROM s
UNION ALL SELECT 'Revenue' AS column_name, (count(*) - count(Revenue))::BIGINT AS missing FROM s
)

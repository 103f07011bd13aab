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
SELECT 'session_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(session_id)::BIGINT AS non_null FROM s
UNION ALL SELECT 'visitor_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(visitor_id)::BIGINT AS non_null FROM s
UNION ALL SELECT 'session_start' AS column_name, 3 AS position, 'timestamp' AS data_type, count(session_start)::BIGINT AS non_null FROM s
UNION ALL SELECT 'exported_at' AS column_name, 4 AS position, 'timestamp' AS data_type, count(exported_at)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Administrative' AS column_name, 5 AS position, 'bigint' AS data_type, count(Administrative)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_name, 6 AS position, 'double' AS data_type, count(Administrative_Duration)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Informational' AS column_name, 7 AS position, 'bigint' AS data_type, count(Informational)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Informational_Duration' AS column_name, 8 AS position, 'double' AS data_type, count(Informational_Duration)::BIGINT AS non_null FROM s
UNION ALL SELECT 'ProductRelated' AS column_name, 9 AS position, 'bigint' AS data_type, count(ProductRelated)::BIGINT AS non_null FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_name, 10 AS position, 'double' AS data_type, count(ProductRelated_Duration)::BIGINT AS non_null FROM s
UNION ALL SELECT 'BounceRates' AS column_name, 11 AS position, 'double' AS data_type, count(BounceRates)::BIGINT AS non_null FROM s
UNION ALL SELECT 'ExitRates' AS column_name, 12 AS position, 'double' AS data_type, count(ExitRates)::BIGINT AS non_null FROM s
UNION ALL SELECT 'PageValues' AS column_name, 13 AS position, 'double' AS data_type, count(PageValues)::BIGINT AS non_null FROM s
UNION ALL SELECT 'SpecialDay' AS column_name, 14 AS position, 'double' AS data_type, count(SpecialDay)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Month' AS column_name, 15 AS position, 'string' AS data_type, count(Month)::BIGINT AS non_null FROM s
UNION ALL SELECT 'OperatingSystems' AS column_name, 16 AS position, 'bigint' AS data_type, count(OperatingSystems)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Browser' AS column_name, 17 AS position, 'bigint' AS data_type, count(Browser)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Region' AS column_name, 18 AS position, 'bigint' AS data_type, count(Region)::BIGINT AS non_null FROM s
UNION ALL SELECT 'TrafficType' AS column_name, 19 AS position, 'bigint' AS data_type, count(TrafficType)::BIGINT AS non_null FROM s
UNION ALL SELECT 'VisitorType' AS column_name, 20 AS position, 'string' AS data_type, count(VisitorType)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Weekend' AS column_name, 21 AS position, 'boolean' AS data_type, count(Weekend)::BIGINT AS non_null FROM s
UNION ALL SELECT 'Revenue' AS column_name, 22 AS position, 'boolean' AS data_type, count(Revenue)::BIGINT AS non_null FROM s
)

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
, v AS (SELECT CAST(Administrative AS DOUBLE) AS Administrative, CAST(Administrative_Duration AS DOUBLE) AS Administrative_Duration, CAST(Informational AS DOUBLE) AS Informational, CAST(Informational_Duration AS DOUBLE) AS Informational_Duration, CAST(ProductRelated AS DOUBLE) AS ProductRelated, CAST(ProductRelated_Duration AS DOUBLE) AS ProductRelated_Duration, CAST(BounceRates AS DOUBLE) AS BounceRates, CAST(ExitRates AS DOUBLE) AS ExitRates, CAST(PageValues AS DOUBLE) AS PageValues, CAST(SpecialDay AS DOUBLE) AS SpecialDay, CAST(OperatingSystems AS DOUBLE) AS OperatingSystems, CAST(Browser AS DOUBLE) AS Browser, CAST(Region AS DOUBLE) AS Region, CAST(TrafficType AS DOUBLE) AS TrafficType FROM s), l AS (UNPIVOT v ON Administrative, Administrative_Duration, Informational, Informational_Duration, ProductRelated, ProductRelated_Duration, BounceRates, ExitRates, PageValues, SpecialDay, OperatingSystems, Browser, Region, TrafficType INTO NAME column_name VALUE x)
SELECT column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY column_name

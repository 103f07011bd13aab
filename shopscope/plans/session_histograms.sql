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
, v AS (SELECT CAST(Administrative AS DOUBLE) AS Administrative, CAST(Administrative_Duration AS DOUBLE) AS Administrative_Duration, CAST(Informational AS DOUBLE) AS Informational, CAST(Informational_Duration AS DOUBLE) AS Informational_Duration, CAST(ProductRelated AS DOUBLE) AS ProductRelated, CAST(ProductRelated_Duration AS DOUBLE) AS ProductRelated_Duration, CAST(BounceRates AS DOUBLE) AS BounceRates, CAST(ExitRates AS DOUBLE) AS ExitRates, CAST(PageValues AS DOUBLE) AS PageValues, CAST(SpecialDay AS DOUBLE) AS SpecialDay, CAST(OperatingSystems AS DOUBLE) AS OperatingSystems, CAST(Browser AS DOUBLE) AS Browser, CAST(Region AS DOUBLE) AS Region, CAST(TrafficType AS DOUBLE) AS TrafficType FROM s), l AS (UNPIVOT v ON Administrative, Administrative_Duration, Informational, Informational_Duration, ProductRelated, ProductRelated_Duration, BounceRates, ExitRates, PageValues, SpecialDay, OperatingSystems, Browser, Region, TrafficType INTO NAME column_name VALUE x),
r AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM l GROUP BY column_name),
b0 AS (SELECT l.column_name, x, lo, hi, (hi - lo) / 30 AS step,
              least(CAST(floor((x - lo) * (30 / (hi - lo))) AS INTEGER), 29) AS b FROM l JOIN r USING (column_name)),
b1 AS (SELECT *, CASE WHEN x < lo + b * step THEN b - 1 ELSE b END AS b1 FROM b0),
b2 AS (SELECT column_name, CASE WHEN b1 <> 29 AND x >= (CASE WHEN b1 + 1 >= 30 THEN hi ELSE lo + (b1 + 1) * step END) THEN b1 + 1 ELSE b1 END AS bin FROM b1),
c AS (SELECT column_name, bin, count(*) AS n FROM b2 GROUP BY ALL),
g AS (SELECT column_name, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 30) AS lower,
             CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 30) END AS upper FROM r, range(30) t(i))
SELECT g.column_name, g.bin, g.lower, g.upper, coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c USING (column_name, bin)

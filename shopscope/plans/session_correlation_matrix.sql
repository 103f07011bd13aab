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
SELECT 'Administrative' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative_Duration' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Administrative_Duration AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative_Duration AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational_Duration' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Informational_Duration AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational_Duration AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated_Duration' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated_Duration AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'BounceRates' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(BounceRates AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(BounceRates AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ExitRates' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(ExitRates AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(ExitRates AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'PageValues' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(PageValues AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(PageValues AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'SpecialDay' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(SpecialDay AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(SpecialDay AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'OperatingSystems' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(OperatingSystems AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(OperatingSystems AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Browser' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Browser AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Browser AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Region' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Region AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Region AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'TrafficType' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(TrafficType AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(TrafficType AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Weekend' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Weekend AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Weekend AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Administrative_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Administrative_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Administrative_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Informational_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Informational_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Informational_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'ProductRelated_Duration' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(ProductRelated_Duration AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'BounceRates' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(BounceRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(BounceRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'ExitRates' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(ExitRates AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(ExitRates AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'PageValues' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(PageValues AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(PageValues AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'SpecialDay' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(SpecialDay AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(SpecialDay AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'OperatingSystems' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(OperatingSystems AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(OperatingSystems AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Browser' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Browser AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Browser AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Region' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Region AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Region AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'TrafficType' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(TrafficType AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(TrafficType AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Weekend' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Weekend AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Weekend AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Revenue' AS column_a, 'Revenue' AS column_b, CASE WHEN isnan(corr(CAST(Revenue AS DOUBLE), CAST(Revenue AS DOUBLE))) THEN NULL ELSE corr(CAST(Revenue AS DOUBLE), CAST(Revenue AS DOUBLE)) END AS correlation FROM s
)

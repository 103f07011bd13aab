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
UNION ALL SELECT 'Administrative' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Administrative' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Administrative AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Administrative AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'Informational' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(Informational AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(Informational AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Administrative' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Administrative AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Administrative AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'Informational' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(Informational AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(Informational AS DOUBLE)) END AS correlation FROM s
UNION ALL SELECT 'ProductRelated' AS column_a, 'ProductRelated' AS column_b, CASE WHEN isnan(corr(CAST(ProductRelated AS DOUBLE), CAST(ProductRelated AS DOUBLE))) THEN NULL ELSE corr(CAST(ProductRelated AS DOUBLE), CAST(ProductRelated AS DOUBLE)) END AS correlation FROM s
)

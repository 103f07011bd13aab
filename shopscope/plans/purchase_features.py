"""Model inputs for purchase prediction: the numeric feature table, stratified
split and folds, and the alignment of new scoring requests to the training
feature list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import ordering
from shopscope.operators.features import log1p_or_null, one_hot, one_hot_levels
from shopscope.plans.session_reports import sessions
from shopscope.session import case_sensitive
from shopscope.sources.tables import read_table

SEED = 42
# Columns kept as numbers, in table order; the four code columns are dropped.
NUMERIC_FEATURES = [
    "Administrative",
    "Administrative_Duration",
    "Informational",
    "Informational_Duration",
    "ProductRelated",
    "ProductRelated_Duration",
    "BounceRates",
    "ExitRates",
    "PageValues",
    "SpecialDay",
]
LOGGED = ["Administrative_Duration", "Informational_Duration", "ProductRelated_Duration", "PageValues"]
CATEGORICAL = ["Month", "VisitorType"]
# Session columns the feature table is built from.
MODEL_INPUT = NUMERIC_FEATURES + ["Weekend", "Revenue"] + CATEGORICAL


class FeatureSpec:
    """The training feature list: fixed numeric columns, Weekend, then one-hot levels."""

    def __init__(self, levels: dict[str, list]):
        self.levels = levels

    @property
    def dummies(self) -> list[str]:
        return [f"{c}_{v}" for c in CATEGORICAL for v in self.levels[c]]

    @property
    def names(self) -> list[str]:
        return NUMERIC_FEATURES + ["Weekend"] + self.dummies

    def one_hot_columns(self) -> list[Column]:
        cols = []
        for c in CATEGORICAL:
            cols += one_hot(None, c, self.levels[c])
        return cols


def feature_spec(s: DataFrame) -> FeatureSpec:
    """Levels of Month and VisitorType as stored (exact text), sorted."""
    return FeatureSpec(one_hot_levels(s, CATEGORICAL))


def feature_exprs(spec: FeatureSpec) -> list[Column]:
    """Expressions of the training features, in ``spec.names`` order (unnamed)."""
    numeric = [log1p_or_null(c) if c in LOGGED else F.col(c) for c in NUMERIC_FEATURES]
    dummies = [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for c in CATEGORICAL for v in spec.levels[c]]
    return numeric + [F.col("Weekend").cast("int")] + dummies


def model_features_of(s: DataFrame, spec: FeatureSpec | None = None) -> DataFrame:
    """session_id, numeric features (skewed ones as ln(1 + x)), Weekend and Revenue as 1/0,
    then one int indicator per Month and VisitorType level."""
    spec = spec or feature_spec(s)
    exprs = [e.alias(n) for e, n in zip(feature_exprs(spec), spec.names)]
    n_fixed = len(NUMERIC_FEATURES) + 1
    return s.select("session_id", *exprs[:n_fixed], F.col("Revenue").cast("int").alias("Revenue"), *exprs[n_fixed:])


def safe_names(spec: FeatureSpec) -> list[str]:
    """Positional stand-ins for the feature names.

    Level names may differ only by case ('Month_Dec', 'Month_dec'), which Spark
    resolves case-insensitively by default, so no job refers to a feature by
    its real name: jobs work on positional names and give the real names only
    in their final projection.
    """
    return [f"_f{i}" for i in range(len(spec.names))]


def model_features_safe(s: DataFrame, spec: FeatureSpec) -> DataFrame:
    """session_id, Revenue and the features under positional names."""
    exprs = [e.alias(n) for e, n in zip(feature_exprs(spec), safe_names(spec))]
    return s.select("session_id", F.col("Revenue").cast("int").alias("Revenue"), *exprs)


def restore_names(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rename positional feature columns back to the real feature names (a pure projection)."""
    mapping = dict(zip(safe_names(spec), spec.names))
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def session_model_features(spark: SparkSession, base: str) -> DataFrame:
    """The numeric training table of all sessions."""
    return model_features_of(sessions(case_sensitive(spark), base, MODEL_INPUT))


def align_requests(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Requests in the training feature layout: missing numbers 0, unknown levels set nothing."""
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    weekend = F.coalesce(F.col("Weekend").cast("int"), F.lit(0)).alias("Weekend")
    return requests.select("request_id", *numeric, weekend, *spec.one_hot_columns())


def score_request_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Scoring requests aligned to the training feature list of the session table."""
    spark = case_sensitive(spark)
    spec = feature_spec(sessions(spark, base, CATEGORICAL))
    return align_requests(read_table(spark, base, "score_requests"), spec)


def labelled(s: DataFrame) -> DataFrame:
    return s.where(F.col("Revenue").isNotNull())


def stratified_split_of(s: DataFrame, test_share: float = 0.2) -> DataFrame:
    return ordering.hash_split(s, "session_id", test_share, seed=SEED, label="Revenue")


def session_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 split of labelled sessions preserving the purchase share (seed 42)."""
    s = labelled(sessions(spark, base, ["Revenue"]))
    return stratified_split_of(s).select("session_id", "part")


def session_stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Three contiguous folds within each purchase class, in session_id order."""
    s = labelled(sessions(spark, base, ["Revenue"]))
    return ordering.contiguous_folds(s, [F.col("session_id")], 3, part_cols=["Revenue"]).select("session_id", "Revenue", "fold")


def complete_training_rows(safe: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Labelled rows with every feature present (models cannot take missing values)."""
    out = safe.where(F.col("Revenue").isNotNull())
    for c in safe_names(spec):
        out = out.where(F.col(c).isNotNull())
    return out


def smote_oversample(spark: SparkSession, base: str) -> DataFrame:
    """All complete labelled sessions plus synthetic purchasing sessions to balance the classes."""
    from shopscope.operators.smote import smote

    s = sessions(case_sensitive(spark), base, MODEL_INPUT)
    spec = feature_spec(s)
    rows = complete_training_rows(model_features_safe(s, spec), spec)
    out = smote(rows, "session_id", "Revenue", safe_names(spec), k=5, seed=SEED)
    first = len(NUMERIC_FEATURES) + 1
    names = safe_names(spec)
    ordered = out.select("source_session_id", "neighbour_session_id", "synthetic", *names[:first], "Revenue", *names[first:])
    return restore_names(ordered, spec)

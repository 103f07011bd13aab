"""Salary study: outlier removal, level codes, scaling, distributions,
correlations, a high-salary logistic model, a least-squares salary model with
its residual trend, and cross-validation.

Most jobs start from the *kept* reports: rows whose salary is NULL or lies
within the interquartile fences of the non-NULL salaries.  The quartiles are
exact (linear interpolation) and found by distributed selection, so the
filter itself is a plain predicate with two literal fences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators import distribution, linear, metrics, ordering, profile
from shopscope.operators.features import apply_scaling, label_encode, standard_scaling
from shopscope.operators.lowess import lowess_trend
from shopscope.operators.quantiles import approx_quantiles, exact_quantile, exact_quantiles
from shopscope.sources.tables import SALARY_REPORTS, read_table

SALARY_COLUMNS = [f.name for f in SALARY_REPORTS.fields]
SEED = 42


def salary_reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "salary_reports")


@dataclass
class Fences:
    q1: float | None
    median: float | None
    q3: float | None

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - 1.5 * self.iqr

    @property
    def upper(self):
        return None if self.q1 is None else self.q3 + 1.5 * self.iqr


def salary_fences(reports: DataFrame, col: str = "salary") -> Fences:
    q = exact_quantile(reports, col, [0.25, 0.5, 0.75])
    if q["n"] == 0:
        return Fences(None, None, None)
    return Fences(q[0.25], q[0.5], q[0.75])


def keep_within(reports: DataFrame, fences: Fences, col: str = "salary") -> DataFrame:
    """Rows with a NULL value or a value within the fences, ends included."""
    x = F.col(col)
    if fences.q1 is None:
        return reports
    return reports.where(x.isNull() | x.between(F.lit(fences.lower), F.lit(fences.upper)))


def kept_reports(spark: SparkSession, base: str | DataFrame) -> DataFrame:
    """Reports without salary outliers; ``base`` may also be this table itself, so several jobs can share one."""
    if isinstance(base, DataFrame):
        return base
    r = salary_reports(spark, base)
    return keep_within(r, salary_fences(r))


def with_level_codes(kept: DataFrame) -> DataFrame:
    """Alphabetical 0-based codes of experience and expertise levels, fitted on kept rows."""
    out = label_encode(kept, "experience_level", "experience_code")
    return label_encode(out, "expertise_level", "expertise_code")


def with_usd_z(kept: DataFrame) -> DataFrame:
    """salary_in_usd standardized over kept rows (population deviation, 0 becomes 1)."""
    sc = standard_scaling(kept, ["salary_in_usd"])
    return apply_scaling(kept, sc, suffix="_z")


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """Kept reports with level codes and standardized dollars: the salary model's input."""
    return with_usd_z(with_level_codes(kept_reports(spark, base)))


# ---------------------------------------------------------------- filtering and profiles


def salary_outlier_filter(spark: SparkSession, base: str) -> DataFrame:
    """Reports with NULL salary or salary within the exact interquartile fences."""
    return kept_reports(spark, base).select(*SALARY_COLUMNS)


def approx_salary_outlier_filter(spark: SparkSession, base: str, accuracy: int = 100_000) -> DataFrame:
    """The same filter with fences from a fixed-size quantile sketch, for very large tables."""
    r = salary_reports(spark, base)
    q = approx_quantiles(r, ["salary"], [0.25, 0.75], accuracy).first()["salary"]
    if q is None:
        return r.withColumn("lower_fence", F.lit(None).cast("double")).withColumn("upper_fence", F.lit(None).cast("double"))
    q1, q3 = float(q[0]), float(q[1])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    kept = r.where(F.col("salary").isNull() | F.col("salary").between(F.lit(lo), F.lit(hi)))
    return kept.select(*SALARY_COLUMNS, F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"))


def salary_shape_after_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the kept reports."""
    kept = kept_reports(spark, base)
    return kept.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(SALARY_COLUMNS)).alias("columns"))


def salary_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles, median, IQR and fences of reported salary."""
    f = salary_fences(salary_reports(spark, base))
    return spark.createDataFrame(
        [(f.q1, f.median, f.q3, f.iqr, f.lower, f.upper)],
        "q1 double, median double, q3 double, iqr double, lower_fence double, upper_fence double",
    )


def salary_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """NULLs per column of the salary reports (empty text is a value)."""
    return profile.missing_counts(salary_reports(spark, base), nan_is_missing=False)


def salary_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of year, salary and dollars."""
    return profile.describe(salary_reports(spark, base), ["work_year", "salary", "salary_in_usd"])


def salary_usd_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, sample std, min and max of dollars, with mean and std rounded half-even."""
    r = salary_reports(spark, base)
    one = r.agg(
        F.avg("salary_in_usd").alias("mean"),
        F.stddev_samp("salary_in_usd").alias("std"),
        F.min("salary_in_usd").alias("min"),
        F.max("salary_in_usd").alias("max"),
    )
    return one.select("mean", "std", "min", "max", F.bround("mean", 2).alias("mean_2dp"), F.bround("std", 2).alias("std_2dp"))


def salary_level_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct experience and expertise levels in order of first appearance (smallest id)."""
    r = salary_reports(spark, base)
    long = r.select("report_id", "experience_level", "expertise_level").unpivot(
        ["report_id"], ["experience_level", "expertise_level"], "column_name", "value"
    )
    first = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.min("report_id").alias("_first"))
    # One row per distinct level: a small table, ranked per column.
    w = Window.partitionBy("column_name").orderBy("_first", "value")
    return first.select("column_name", "value", F.row_number().over(w).alias("first_seen"))


def salary_level_codes(spark: SparkSession, base: str) -> DataFrame:
    """Kept reports with alphabetical codes of the two level columns."""
    coded = with_level_codes(kept_reports(spark, base))
    return coded.select("report_id", "experience_level", "experience_code", "expertise_level", "expertise_code")


def salary_usd_standardized(spark: SparkSession, base: str) -> DataFrame:
    """Dollars standardized to mean 0 and population deviation 1 over kept reports."""
    return with_usd_z(kept_reports(spark, base)).select("report_id", "salary_in_usd_z")


def high_salary_of(kept: DataFrame) -> DataFrame:
    med = exact_quantile(kept, "salary_in_usd", [0.5])
    m = med.get(0.5)
    flag = F.when(F.col("salary_in_usd") >= F.lit(m), F.lit(1)).otherwise(F.lit(0)) if m is not None else F.lit(0)
    return kept.withColumn("High_Salary", flag)


def high_salary_flag(spark: SparkSession, base: str) -> DataFrame:
    """1 for kept reports at or above the exact median dollars, else 0."""
    return high_salary_of(kept_reports(spark, base)).select("report_id", "High_Salary")


def salary_growth(spark: SparkSession, base: str) -> DataFrame:
    """Median dollars per year and pair of levels over kept reports, and the change from the year before in percent."""
    levels = ["experience_level", "expertise_level"]
    medians = exact_quantiles(kept_reports(spark, base), ["work_year", *levels], "salary_in_usd", {"median_usd": 0.5})
    # One row per year in each window.
    years = Window.partitionBy(*levels).orderBy("work_year").rangeBetween(-1, -1)
    before = F.first("median_usd").over(years)
    change = F.when(before != 0, 100 * (F.col("median_usd") - before) / before)
    return medians.select("work_year", *levels, F.col("n").alias("reports"), "median_usd", change.alias("change_pct"))


def salary_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson correlation of year, salary, dollars and the level codes (kept rows)."""
    coded = with_level_codes(kept_reports(spark, base))
    return profile.correlation_matrix(coded, ["work_year", "salary", "salary_in_usd", "experience_code", "expertise_code"])


# ---------------------------------------------------------------- distributions


def salary_box_by_experience(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of dollars per experience level over kept reports."""
    return distribution.box_stats(kept_reports(spark, base), "experience_level", "salary_in_usd")


def salary_histogram_auto(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of kept dollars with the automatic bin count."""
    return distribution.histogram_auto(kept_reports(spark, base), "salary_in_usd")


def salary_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of kept dollars on 200 points."""
    return distribution.kde(kept_reports(spark, base), "salary_in_usd", points=200, cut=3.0)


# ---------------------------------------------------------------- splits and folds


def salary_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 70/30 split of kept reports, ceil(0.3 n) test rows."""
    kept = kept_reports(spark, base).select("report_id")
    return ordering.hash_split(kept, "report_id", 0.3, seed=SEED).select("report_id", "part")


def folds_of(kept: DataFrame, k: int = 5) -> DataFrame:
    return ordering.contiguous_folds(kept, [F.col("report_id")], k)


def salary_folds(spark: SparkSession, base: str) -> DataFrame:
    """Five contiguous folds of kept reports in report_id order."""
    return folds_of(kept_reports(spark, base).select("report_id")).select("report_id", "fold")


# ---------------------------------------------------------------- least-squares salary model

FEATURES = ["experience_code", "expertise_code"]


def linear_fit_of(table: DataFrame) -> list[float]:
    return linear.fit_least_squares(table, FEATURES, "salary_in_usd_z")


def salary_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of standardized dollars on the two level codes, with intercept."""
    coef = linear_fit_of(model_table(spark, base))
    return spark.createDataFrame(list(zip(["intercept", *FEATURES], coef)), "term string, coefficient double")


def predictions_of(table: DataFrame) -> DataFrame:
    coef = linear_fit_of(table)
    pred = linear.predict_linear(coef, FEATURES)
    return table.select(
        "report_id",
        F.col("salary_in_usd_z").alias("actual"),
        pred.alias("predicted"),
    ).withColumn("residual", F.col("actual") - F.col("predicted"))


def salary_linear_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Actual and predicted standardized dollars and residual per kept report."""
    return predictions_of(model_table(spark, base))


def salary_regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MSE, MAE and R-squared of the salary model over kept reports."""
    return linear.regression_metrics(salary_linear_predictions(spark, base), "actual", "predicted")


def salary_cross_validation(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five-fold R-squared, MAE and MSE (fold mean as SST baseline), and their means."""
    table = folds_of(model_table(spark, base), k)
    fits = linear.cross_validated_fits(table, FEATURES, "salary_in_usd_z", "fold")
    coef_rows = [(f, *c) for f, c in fits.items()]
    cdf = spark.createDataFrame(coef_rows, "fold int, b0 double, b1 double, b2 double")
    pred = F.col("b0") + F.col("b1") * F.col("experience_code") + F.col("b2") * F.col("expertise_code")
    e = F.col("salary_in_usd_z") - pred
    per = (
        table.join(F.broadcast(cdf), "fold")
        .groupBy("fold")
        .agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.var_pop("salary_in_usd_z").alias("_v"))
        .select(
            F.col("fold").cast("string").alias("fold"),
            F.when(F.col("_v") > 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2"),
            "mae",
            "mse",
        )
    )
    mean = per.agg(F.lit("mean").alias("fold"), F.avg("r2").alias("r2"), F.avg("mae").alias("mae"), F.avg("mse").alias("mse"))
    return per.unionByName(mean)


def salary_predictions_ranked(spark: SparkSession, base: str) -> DataFrame:
    """Predictions ordered by actual value (ties by id), renumbered from 0."""
    pred = salary_linear_predictions(spark, base)
    ranked = ordering.rank_rows(pred, [F.col("actual"), F.col("report_id")], rank_name="position")
    return ranked.select(F.col("position").cast("long"), "report_id", "actual", "predicted")


def salary_residual_trend(spark: SparkSession, base: str) -> DataFrame:
    """Robust LOWESS trend of residuals against predictions (frac 2/3, three robustness steps)."""
    pred = salary_linear_predictions(spark, base)
    return lowess_trend(pred, "predicted", "residual", frac=2.0 / 3.0, iterations=3)


# ---------------------------------------------------------------- high-salary logistic model


def fit_high_salary(flagged: DataFrame) -> LogisticRegressionModel:
    """L2 logistic regression (C = 1, intercept free) of High_Salary on the expertise code.

    The single feature takes few values, so rows are first reduced to one row
    per (code, class) with a weight; MLlib's weighted objective is the mean
    loss, so regParam = 1 / n reproduces 0.5 * b^2 + sum of losses.
    """
    grouped = flagged.groupBy("expertise_code", "High_Salary").agg(F.count(F.lit(1)).cast("double").alias("w"))
    n = flagged.count()
    data = VectorAssembler(inputCols=["expertise_code"], outputCol="features").transform(
        grouped.withColumn("label", F.col("High_Salary").cast("double"))
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", regParam=1.0 / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    return lr.fit(data)


def high_salary_model(kept: DataFrame) -> tuple[LogisticRegressionModel, DataFrame]:
    """The model fitted on all kept reports, and these with their flags and codes."""
    flagged = with_level_codes(high_salary_of(kept))
    return fit_high_salary(flagged), flagged


def high_salary_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Intercept and expertise-code coefficient of the high-salary model."""
    model, _ = high_salary_model(kept_reports(spark, base))
    rows = [("intercept", float(model.intercept)), ("expertise_code", float(model.coefficients[0]))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def high_salary_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points and area of the high-salary model's probabilities over kept reports."""
    model, flagged = high_salary_model(kept_reports(spark, base))
    b0, b1 = float(model.intercept), float(model.coefficients[0])
    scored = flagged.select(
        F.lit(1).alias("_g"),
        F.col("High_Salary"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(b0) + F.lit(b1) * F.col("expertise_code"))))).alias("score"),
    )
    curve = metrics.roc_curve(scored, ["_g"], "High_Salary", "score")
    auc = metrics.roc_auc(scored, ["_g"], "High_Salary", "score").select("_g", "auc")
    return curve.join(F.broadcast(auc), "_g").select("point", "threshold", "fpr", "tpr", "auc")


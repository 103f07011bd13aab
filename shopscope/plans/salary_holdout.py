"""The salary models tested on reports that they have not seen, and scatter tables small enough to draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import distribution, linear, metrics, ordering
from shopscope.plans.salary import FEATURES, SEED, fit_high_salary, high_salary_of, linear_fit_of, model_table
from shopscope.session import shared_dir


def holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Test reports with what both models say of them, fitted on the other 70% of the kept reports.

    ``probability`` is NULL where the training part lacks one of the two classes.
    """
    stored = shared_dir(spark, "salary-split")
    ordering.hash_split(high_salary_of(model_table(spark, base)), "report_id", 0.3, seed=SEED).write.parquet(stored)
    reports = spark.read.parquet(stored)
    train, test = (reports.where(F.col("part") == part) for part in ("train", "test"))
    predicted = linear.predict_linear(linear_fit_of(train), FEATURES)
    probability = F.lit(None).cast("double")
    if train.select("High_Salary").distinct().count() == 2:
        model = fit_high_salary(train)
        probability = 1 / (1 + F.exp(-(F.lit(float(model.intercept)) + float(model.coefficients[0]) * F.col("expertise_code"))))
    actual = F.col("salary_in_usd_z")
    return test.select("report_id", actual.alias("actual"), predicted.alias("predicted"), (actual - predicted).alias("residual"), "High_Salary", probability.alias("probability"))


def salary_holdout_evaluation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Both salary models' answers for each test report.

    Their errors (``errors``: mse, mae, r2) and the ROC curve with its area (``roc_curve``) are
    written beside the answers (``reports``) as tables in ``out_dir``.
    """
    out = out_dir or shared_dir(spark, "salary-holdout")
    holdout_predictions(spark, base).write.mode("overwrite").parquet(f"{out}/reports")
    reports = spark.read.parquet(f"{out}/reports")
    linear.regression_metrics(reports, "actual", "predicted").write.mode("overwrite").parquet(f"{out}/errors")
    scored = reports.where(F.col("probability").isNotNull()).withColumn("model", F.lit("high salary"))
    area = metrics.roc_auc(scored, ["model"], "High_Salary", "probability").select("model", "auc")
    metrics.roc_curve(scored, ["model"], "High_Salary", "probability").join(area, "model").write.mode("overwrite").parquet(f"{out}/roc_curve")
    return reports


def salary_scatter_cells(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Two scatter charts as counts of reports in a grid: expertise against dollars, and actual against predicted salary."""
    kept = model_table(spark, base).select(F.lit("expertise").alias("chart"), F.col("expertise_code").cast("double").alias("x"), F.col("salary_in_usd").cast("double").alias("y"))
    tested = holdout_predictions(spark, base).select(F.lit("prediction").alias("chart"), F.col("actual").alias("x"), F.col("predicted").alias("y"))
    return distribution.point_cells(kept.unionByName(tested), "chart", "x", "y", bins).withColumnRenamed("rows", "reports")

"""Design efficiency: label sessions by how much of their time went to product
pages and whether they bought, and model that three-class label from the
time shares with a multinomial logistic regression.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.columns import DURATIONS
from shopscope.operators import metrics, ordering
from shopscope.operators.sessions import with_efficiency, with_time_shares
from shopscope.plans.session_reports import sessions
from shopscope.session import shared_dir

SEED = 42
SHARES = ["Prop_Admin", "Prop_Info", "Prop_Product"]
CLASSES = [0, 1, 2]


def efficiency_split(s: DataFrame, test_share: float = 0.3) -> DataFrame:
    """Sessions with shares and category, split 70/30 by a seeded hash first; rows with a
    missing share are dropped from each part afterwards."""
    e = with_efficiency(with_time_shares(s)).select("session_id", *SHARES, "Session_Category")
    split = ordering.hash_split(e, "session_id", test_share, seed=SEED)
    complete = F.col(SHARES[0]).isNotNull() & F.col(SHARES[1]).isNotNull() & F.col(SHARES[2]).isNotNull()
    return split.where(complete).withColumn("features", array_to_vector(F.array(*[F.col(c) for c in SHARES])))


def fit_multinomial(train: DataFrame):
    """Softmax regression with penalty 0.5 * ||W||^2 on summed losses (C = 1), intercepts free."""
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="multinomial",
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    )
    return lr.fit(train.withColumn("label", F.col("Session_Category").cast("double")))


def _trained(spark: SparkSession, base: str):
    data = efficiency_split(sessions(spark, base, DURATIONS + ["Revenue"])).persist()
    model = fit_multinomial(data.where(F.col("part") == "train"))
    return data, model


def efficiency_multinomial_model(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the three-class model: one row per class and term (intercept, shares)."""
    data, model = _trained(spark, base)
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    rows = []
    for k in range(coef.shape[0]):
        rows.append((k, "intercept", float(icpt[k])))
        for j, name in enumerate(SHARES):
            rows.append((k, name, float(coef[k, j])))
    data.unpersist()
    return spark.createDataFrame(rows, "class int, term string, coefficient double")


def design_efficiency(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Classification report of the three-class model on the held-out 30%.

    The report and the test confusion matrix are also written as Parquet under ``out_dir``.
    """
    data, model = _trained(spark, base)
    test = model.transform(data.where(F.col("part") == "test")).select(
        F.col("Session_Category").cast("long").alias("actual"), F.col("prediction").cast("long").alias("predicted")
    )
    report = metrics.classification_report(test, "actual", "predicted", CLASSES)
    classes = spark.createDataFrame([(1, c) for c in CLASSES], "_g int, class long")
    confusion = metrics.confusion_matrix(test.withColumn("_g", F.lit(1)), ["_g"], "actual", "predicted", classes).drop("_g")
    out = out_dir or shared_dir(spark, "design-efficiency")
    report.write.mode("overwrite").parquet(os.path.join(out, "classification_report"))
    confusion.write.mode("overwrite").parquet(os.path.join(out, "confusion_matrix"))
    data.unpersist()
    return spark.read.parquet(os.path.join(out, "classification_report"))

"""Products of all shops in one table, with numeric prices and declared fragrance allergens, and a price model.

A product is a shop's page address; its newest page counts.  The newest pages
are chosen before any page is parsed.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.html_fields import INGREDIENTS_MISSING, INGREDIENTS_SECTION_MISSING
from shopscope.operators.joins import join_lookup
from shopscope.operators.linear import regression_metrics
from shopscope.operators.ordering import rank_rows
from shopscope.plans.catalog import pages_with_layout, products_of
from shopscope.session import shared_dir
from shopscope.sources.tables import read_table

log = logging.getLogger(__name__)

#: Fragrance allergens that a product must declare by name.
ALLERGENS = [
    "Alpha-Isomethyl Ionone", "Amyl Cinnamal", "Amylcinnamyl Alcohol", "Anise Alcohol", "Benzyl Alcohol", "Benzyl Benzoate",
    "Benzyl Cinnamate", "Benzyl Salicylate", "Butylphenyl Methylpropional", "Cinnamal", "Cinnamyl Alcohol", "Citral",
    "Citronellol", "Coumarin", "Eugenol", "Evernia Furfuracea Extract", "Evernia Prunastri Extract", "Farnesol", "Geraniol",
    "Hexyl Cinnamal", "Hydroxycitronellal", "Hydroxyisohexyl 3-Cyclohexene Carboxaldehyde", "Isoeugenol", "Limonene",
    "Linalool", "Methyl 2-Octynoate",
]
NUMBER = r"\d+(?:\.\d+)?"
SEED = 42
#: One product in this many is held out from the price model.
HELD_OUT = 5
INGREDIENT_FEATURES = 4096
#: Weight of the squared coefficients in the price model's loss; counts in units of the price.
PENALTY = 10.0


def numbers(text: Column) -> Column:
    """All numbers in a text, in order, with thousands commas ignored."""
    plain = F.regexp_replace(text, r"(?<=\d),(?=\d{3}(?!\d))", "")
    return F.regexp_extract_all(plain, F.lit(f"({NUMBER})")).cast("array<double>")


def declared_allergens(ingredients: Column) -> Column:
    """The listed allergens that a text names, each once, in the order of the list.

    Names stand apart from other letters and digits, in any case and with any white space.  The
    longest name wins, so "Hexyl Cinnamal" does not count as "Cinnamal" too.
    """
    longest_first = "|".join(sorted(ALLERGENS, key=len, reverse=True))
    spaced = F.regexp_replace(ingredients, r"(?U)\s+", " ")
    named = F.regexp_extract_all(spaced, F.lit(rf"(?i)(?<![\p{{L}}\p{{N}}])({longest_first})(?![\p{{L}}\p{{N}}])"))
    found = F.transform(named, F.lower)
    return F.filter(F.array(*map(F.lit, ALLERGENS)), lambda name: F.array_contains(found, F.lower(name)))


def newest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each shop's address; of equal times the largest page id."""
    ok = pages.where(F.col("status_code") == 200)
    newest = ok.groupBy("retailer_id", "url").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    return ok.join(newest.select("page_id"), "page_id", "left_semi")


def product_allergens(spark: SparkSession, base: str) -> DataFrame:
    """One row per product: name, lowest and highest price, currency, ingredients and declared allergens.

    Allergens are NULL where the page has no ingredients, and empty where it declares none.
    """
    newest = newest_pages(pages_with_layout(spark, base))
    shops = read_table(spark, base, "retailers").select("retailer_id", "currency")
    origin = join_lookup(newest.select("page_id", "retailer_id"), shops, "retailer_id", "left")
    prices = numbers(F.col("price"))
    unknown = F.col("ingredients").isin("", INGREDIENTS_MISSING, INGREDIENTS_SECTION_MISSING)
    return products_of(newest).join(origin, "page_id").select(
        "retailer_id",
        "url",
        "page_id",
        "product_name",
        F.get(prices, F.lit(0)).alias("price_low"),
        F.get(prices, F.size(prices) - 1).alias("price_high"),
        "currency",
        "ingredients",
        F.when(~unknown, declared_allergens(F.col("ingredients"))).alias("allergens"),
    )


def price_pipeline() -> Pipeline:
    """Ridge regression of the price on single ingredients, declared allergens and the currency."""
    return Pipeline(stages=[
        HashingTF(inputCol="listed", outputCol="contents", numFeatures=INGREDIENT_FEATURES, binary=True),
        StringIndexer(inputCol="currency", outputCol="currency_code", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="currency_code", outputCol="money", handleInvalid="keep"),
        VectorAssembler(inputCols=["contents", "money", "declared"], outputCol="features"),
        LinearRegression(labelCol="price", predictionCol="predicted_price", regParam=PENALTY, solver="l-bfgs", maxIter=200),
    ])


def with_predicted_prices(products: DataFrame) -> DataFrame:
    """``products`` with their ``part`` and ``predicted_price``; a single product is a training row.

    ``products`` is a stored table.  One in five, and at least one of two, is held out by a hash of
    shop and address.
    """
    n = products.count()
    names = F.split(F.lower("ingredients"), r"\s*,\s*")
    ready = products.select(
        "retailer_id",
        "url",
        ((F.col("price_low") + F.col("price_high")) / 2).alias("price"),
        F.coalesce("currency", F.lit("")).alias("currency"),
        F.concat(F.transform(names, lambda x: F.concat(F.lit("ingredient "), x)), F.transform("allergens", lambda x: F.concat(F.lit("allergen "), x))).alias("listed"),
        F.size("allergens").alias("declared"),
    )
    order = [F.xxhash64(F.lit(SEED), "retailer_id", "url"), F.col("retailer_id"), F.col("url")]
    held_out = max(1, n // HELD_OUT) if n > 1 else 0
    parts = rank_rows(ready, order, rank_name="_place").withColumn("part", F.when(F.col("_place") < held_out, "test").otherwise("train"))
    if n == 0:
        return parts.withColumn("predicted_price", F.lit(None).cast("double"))
    return price_pipeline().fit(parts.where("part = 'train'")).transform(parts)


def product_price_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Price of each product and the model's answer, fitted on the training part only.

    The errors of both parts are logged and stored beside the products.
    """
    out = out_dir or shared_dir(spark, "price-model")
    stored = {name: os.path.join(out, name) for name in ("products", "predictions", "errors")}
    product_allergens(spark, base).where("price_low is not null and allergens is not null").write.parquet(stored["products"])
    predicted = with_predicted_prices(spark.read.parquet(stored["products"]))
    predicted.select("retailer_id", "url", "part", "price", "predicted_price").write.parquet(stored["predictions"])
    predictions = spark.read.parquet(stored["predictions"])
    errors = [regression_metrics(predictions.where(F.col("part") == part), "price", "predicted_price").select(F.lit(part).alias("part"), "*") for part in ("train", "test")]
    errors[0].union(errors[1]).coalesce(1).write.parquet(stored["errors"])
    for row in spark.read.parquet(stored["errors"]).collect():
        log.info("price model, %s products: mse %s, mae %s, r2 %s", row["part"], row["mse"], row["mae"], row["r2"])
    return predictions

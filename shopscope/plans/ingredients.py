"""What products contain: how common each fragrance allergen is, what it goes with in price, and ingredient embeddings."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.quantiles import exact_quantiles
from shopscope.plans.products import product_allergens
from shopscope.session import ensure_checkpoint_dir

SEED = 42
VECTOR_SIZE = 32
#: Ingredients named this far apart in a list still count as neighbours.
WINDOW = 10
PASSES = 10
#: Products that one task learns from in each pass.
PRODUCTS_PER_TASK = 50_000


def prices_by_allergen(products: DataFrame) -> DataFrame:
    """Per currency and declared allergen: its products, their share, and median prices with and without it.

    ``products`` has ``currency``, ``price_low``, ``price_high`` and ``allergens`` (an empty list where none is declared;
    rows with NULL are left out).  Products without a price count, but not for the medians.  An empty currency is a missing one.
    """
    ensure_checkpoint_dir(products.sparkSession)
    price = (F.col("price_low") + F.col("price_high")) / 2
    known = products.where(F.col("allergens").isNotNull())
    # From here on, equal prices are one row, so all allergens of a currency can be set against all its prices.
    listed = known.select(F.coalesce("currency", F.lit("")).alias("currency"), price.alias("price"), F.array_distinct("allergens").alias("allergens")).checkpoint()
    prices = listed.groupBy("currency", "price").agg(F.count(F.lit(1)).alias("all"))
    declaring = listed.select("currency", "price", F.explode("allergens").alias("allergen")).groupBy("currency", "allergen", "price").agg(F.count(F.lit(1)).alias("with"))
    shares = declaring.groupBy("currency", "allergen").agg(F.sum("with").alias("products"))
    shares = shares.join(prices.groupBy("currency").agg(F.sum("all").alias("all")), "currency")

    priced = shares.select("currency", "allergen").join(prices.where("price is not null"), "currency")
    priced = priced.join(declaring, ["currency", "allergen", "price"], "left").withColumn("with", F.coalesce("with", F.lit(0)))
    sides = F.array(F.struct(F.lit(True).alias("declared"), F.col("with").alias("n")), F.struct(F.lit(False).alias("declared"), (F.col("all") - F.col("with")).alias("n")))
    counted = priced.select("currency", "allergen", "price", F.inline(sides)).where("n > 0")
    medians = exact_quantiles(counted, ["currency", "allergen", "declared"], "price", {"median": 0.5}, "n")
    medians = medians.groupBy("currency", "allergen").agg(
        F.max(F.when(F.col("declared"), F.col("median"))).alias("median_with"), F.max(F.when(~F.col("declared"), F.col("median"))).alias("median_without")
    )
    return shares.join(medians, ["currency", "allergen"], "left").select(
        F.nullif("currency", F.lit("")).alias("currency"), "allergen", "products", (100 * F.col("products") / F.col("all")).alias("share_pct"), "median_with", "median_without"
    )


def allergen_prices(spark: SparkSession, base: str) -> DataFrame:
    """How common each fragrance allergen is among the shops' products, and what products with and without it cost."""
    return prices_by_allergen(product_allergens(spark, base))


def embedded_ingredients(products: DataFrame) -> DataFrame:
    """``ingredient`` (lower case), the ``products`` that name it, and its ``vector``.

    Ingredients are the comma-separated names in ``ingredients``.  Those that stand in the same lists, near
    each other, get vectors in similar directions; a product's features are the mean of its ingredients' vectors.
    Each task holds the vectors of all distinct ingredients while it learns.
    """
    ensure_checkpoint_dir(products.sparkSession)
    names = F.transform(F.split(F.lower("ingredients"), ","), lambda name: F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
    lists = products.select(F.filter(names, lambda name: name != "").alias("names")).where(F.size("names") > 0).checkpoint()
    counts = lists.select(F.explode(F.array_distinct("names")).alias("ingredient")).groupBy("ingredient").agg(F.count(F.lit(1)).alias("products"))
    n = lists.count()
    if n == 0:
        return counts.withColumn("vector", F.array().cast("array<double>"))
    tasks = -(-n // PRODUCTS_PER_TASK)
    learner = Word2Vec(inputCol="names", vectorSize=VECTOR_SIZE, windowSize=WINDOW, minCount=1, maxIter=PASSES, numPartitions=tasks, seed=SEED)
    vectors = learner.fit(lists).getVectors().select(F.col("word").alias("ingredient"), vector_to_array("vector").alias("vector"))
    return counts.join(vectors, "ingredient")


def ingredient_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of all ingredients that the shops' products name, as features for allergen analysis and price models."""
    return embedded_ingredients(product_allergens(spark, base).where("allergens is not null"))

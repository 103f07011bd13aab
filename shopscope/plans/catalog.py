"""Product catalogue from stored product pages.

Pages fetched with status 200 are parsed by their retailer's layout into
product records; all other pages are reported as rejects and never parsed.
Records are written as one CSV file set per layout, with the layout's own
column order; those without a known layout are a set of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.operators.html_fields import product_fields
from shopscope.operators.joins import join_lookup
from shopscope.session import shared_dir
from shopscope.sources.csv_files import read_text_csv, write_text_csv
from shopscope.sources.tables import read_table

# Column order of each layout's CSV export: page id, layout and url first, then
# the product fields in the order the exports have always used.
LAYOUT_COLUMNS = {
    "single_price": ["page_id", "layout", "url", "product_name", "ingredients", "price"],
    "price_range": ["page_id", "layout", "url", "product_name", "product_description", "price", "ingredients"],
}
PRODUCT_COLUMNS = ["page_id", "layout", "url", "product_name", "product_description", "price", "ingredients"]
#: The columns of each CSV file set; "other" takes the products without a known layout.
CSV_COLUMNS = LAYOUT_COLUMNS | {"other": PRODUCT_COLUMNS}


def pages_with_layout(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "product_pages")
    retailers = read_table(spark, base, "retailers").select("retailer_id", "layout")
    return join_lookup(pages, retailers, "retailer_id", "left")


def products_of(pages: DataFrame) -> DataFrame:
    """Product rows of pages with status exactly 200 (the gate runs before parsing)."""
    ok = pages.where(F.col("status_code") == 200)
    parsed = ok.select("page_id", "layout", "url", product_fields(F.col("layout"), F.col("html")).alias("f"))
    return parsed.select("page_id", "layout", "url", "f.product_name", "f.product_description", "f.price", "f.ingredients")


def rejects_of(pages: DataFrame) -> DataFrame:
    """Pages not fetched with status 200, with their status."""
    return pages.where(F.col("status_code").isNull() | (F.col("status_code") != 200)).select("page_id", "url", "status_code")


def page_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages whose status is not exactly 200."""
    return rejects_of(read_table(spark, base, "product_pages"))


def extract_single_price_products(spark: SparkSession, base: str) -> DataFrame:
    """Name, ingredients and price from pages of single-price retailers."""
    p = pages_with_layout(spark, base).where(F.col("layout") == "single_price")
    return products_of(p).select("page_id", "url", "product_name", "ingredients", "price")


def extract_price_range_products(spark: SparkSession, base: str) -> DataFrame:
    """Name, description, price range and ingredients from pages of price-range retailers."""
    p = pages_with_layout(spark, base).where(F.col("layout") == "price_range")
    return products_of(p).select("page_id", "url", "product_name", "product_description", "price", "ingredients")


def write_catalog(products: DataFrame, out_dir: str) -> dict[str, str]:
    """One CSV file set per layout, and one of products without a known layout, under ``out_dir``, replacing earlier output."""
    file_set = F.when(F.col("layout").isin(*LAYOUT_COLUMNS), F.col("layout")).otherwise("other")
    paths = {}
    for name, cols in CSV_COLUMNS.items():
        path = os.path.join(out_dir, name)
        write_text_csv(products.where(file_set == name).select(*cols), path)
        paths[name] = path
    return paths


def build_catalog(spark: SparkSession, base: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse pages once into a staged Parquet table, write the CSV sets and the rejects.

    Returns the staged products and rejects.  Staging cuts the lineage, so the
    CSV writes and the caller read parsed rows instead of parsing twice.
    """
    pages = pages_with_layout(spark, base)
    staged = os.path.join(out_dir, "products.parquet")
    products_of(pages).write.mode("overwrite").parquet(staged)
    products = spark.read.parquet(staged)
    write_catalog(products, os.path.join(out_dir, "csv"))
    rejects_path = os.path.join(out_dir, "rejects")
    rejects_of(pages).write.mode("overwrite").parquet(rejects_path)
    return products, spark.read.parquet(rejects_path)


def product_catalog(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Product records of all status-200 pages by layout, written as CSV; rejects written beside."""
    out = out_dir or shared_dir(spark, "product-catalog")
    products, _ = build_catalog(spark, base, out)
    return products.select(*PRODUCT_COLUMNS)


CSV_SCHEMAS = {
    layout: T.StructType(
        [T.StructField("page_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in cols[1:]]
    )
    for layout, cols in CSV_COLUMNS.items()
}


def export_products_csv(spark: SparkSession, base: str, out_dir: str | None = None, verify: bool = True) -> DataFrame:
    """Write product records as CSV, read them back as text and check they are unchanged."""
    out = out_dir or shared_dir(spark, "product-export")
    staged = os.path.join(out, "products.parquet")
    products_of(pages_with_layout(spark, base)).write.mode("overwrite").parquet(staged)
    products = spark.read.parquet(staged)
    paths = write_catalog(products, os.path.join(out, "csv"))
    back = None
    for layout, path in paths.items():
        part = read_text_csv(spark, path, CSV_SCHEMAS[layout])
        for c in PRODUCT_COLUMNS:
            if c not in part.columns:
                part = part.withColumn(c, F.lit(None).cast("string"))
        part = part.select(*PRODUCT_COLUMNS)
        back = part if back is None else back.unionByName(part)
    if verify:
        diff = back.exceptAll(products.select(*PRODUCT_COLUMNS)).limit(1).count()
        diff += products.select(*PRODUCT_COLUMNS).exceptAll(back).limit(1).count()
        if diff:
            raise ValueError("CSV round trip changed product records")
    return back

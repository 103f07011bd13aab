"""The product table and its price model, on texts made up here and on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopscope.plans import catalog, products


def test_allergens_are_whole_names_and_the_longest_wins(spark):
    cases = {
        "Aqua, HEXYL  cinnamal, Isoeugenol": ["Hexyl Cinnamal", "Isoeugenol"],
        "cinnamal; Amyl Cinnamal; Cinnamal": ["Amyl Cinnamal", "Cinnamal"],
        "d-Limonene, Limonene2, éCitral, Methoxycinnamal": ["Limonene"],
        "Methyl 2-Octynoate,Hydroxycitronellal": ["Hydroxycitronellal", "Methyl 2-Octynoate"],
        "Aqua": [],
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    found = {r.text: r.found for r in rows.select("text", products.declared_allergens(F.col("text")).alias("found")).collect()}
    assert found == cases


def test_numbers_ignore_thousands_commas(spark):
    cases = {"£1,234.50 -  £2,000": [1234.5, 2000.0], "£9.99": [9.99], "Price not found": []}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.found for r in rows.select("text", products.numbers(F.col("text")).alias("found")).collect()} == cases


def test_one_row_per_address_from_its_newest_page(spark, odd):
    rows = products.product_allergens(spark, odd).toPandas()
    pages = spark.read.parquet(f"{odd}/product_pages.parquet").where("status_code = 200").drop("html").toPandas()
    newest = pages.sort_values(["fetched_at", "page_id"]).groupby(["retailer_id", "url"]).page_id.last()
    assert rows.set_index(["retailer_id", "url"]).page_id.sort_index().to_dict() == newest.to_dict()
    texts = catalog.products_of(catalog.pages_with_layout(spark, odd)).toPandas().set_index("page_id")
    assert rows.set_index("page_id").ingredients.to_dict() == texts.ingredients[rows.page_id].to_dict()
    assert (rows.price_low.dropna() <= rows.price_high.dropna()).all()


def test_price_model_beats_the_mean_and_repeats_itself(spark, odd, tmp_path):
    first = products.product_price_model(spark, odd, str(tmp_path / "a")).toPandas()
    again = products.product_price_model(spark, odd, str(tmp_path / "b")).toPandas()
    keys = ["retailer_id", "url"]
    assert first.sort_values(keys).part.tolist() == again.sort_values(keys).part.tolist()
    assert set(first.part) == {"train", "test"} and first.predicted_price.notna().all()
    train = first[first.part == "train"]
    assert ((train.price - train.predicted_price) ** 2).mean() <= train.price.var(ddof=0)
    errors = {r.part: r.mse for r in spark.read.parquet(str(tmp_path / "a" / "errors")).collect()}
    test = first[first.part == "test"]
    assert abs(errors["test"] - ((test.price - test.predicted_price) ** 2).mean()) < 1e-6


def test_price_model_of_few_products(spark):
    schema = "retailer_id long, url string, price_low double, price_high double, currency string, ingredients string, allergens array<string>"
    rows = [(1, "a", 4.0, 6.0, "GBP", "Aqua", []), (1, "b", 8.0, 8.0, None, "Aqua, Citral", ["Citral"])]
    for n, parts in ((0, []), (1, ["train"]), (2, ["test", "train"])):
        found = products.with_predicted_prices(spark.createDataFrame(rows[:n], schema)).collect()
        assert sorted(r.part for r in found) == parts
        assert all(r.predicted_price is not None for r in found)

"""Allergen prices against a plain version, and embeddings of ingredient lists made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shopscope.plans import ingredients
from shopscope.plans.products import product_allergens

SCHEMA = "currency string, price_low double, price_high double, allergens array<string>"


def plain_prices(products: pd.DataFrame) -> dict:
    products = products[products.allergens.notna()]
    found = {}
    for currency, group in products.groupby(products.currency.fillna("-")):
        price = (group.price_low + group.price_high) / 2
        for name in {name for names in group.allergens for name in names}:
            has = group.allergens.map(lambda names: name in names)
            found[currency, name] = [has.sum(), 100 * has.mean(), price[has].median(), price[~has].median()]
    return found


def same(got: pd.DataFrame, want: dict) -> None:
    rows = {(r.currency or "-", r.allergen): [r.products, r.share_pct, r.median_with, r.median_without] for r in got.itertuples()}
    assert rows.keys() == want.keys() and len(rows) == len(got)
    for key, values in want.items():
        assert np.allclose(np.array(rows[key], float), np.array(values, float), equal_nan=True), key


def test_allergen_prices_of_odd_products(spark):
    rows = [
        ("GBP", 4.0, 6.0, ["Citral", "Linalool"]), ("GBP", 5.0, 5.0, ["Citral"]), ("GBP", 8.0, 9.0, []), ("GBP", None, None, ["Linalool", "Geraniol"]),
        ("GBP", 1.0, 1.0, None), ("EUR", 7.0, 7.0, ["Citral"]), (None, 2.0, 2.0, ["Citral"]), (None, 3.0, 3.0, []), ("USD", 3.0, 3.0, []),
    ]
    products = spark.createDataFrame(rows, SCHEMA)
    same(ingredients.prices_by_allergen(products).toPandas(), plain_prices(products.toPandas()))
    assert ingredients.prices_by_allergen(products.limit(0)).collect() == []


def test_allergen_prices_of_stored_pages(spark, sf0001):
    want = plain_prices(product_allergens(spark, sf0001).toPandas())
    assert want
    same(ingredients.allergen_prices(spark, sf0001).toPandas(), want)


def test_ingredients_of_the_same_products_lie_close(spark):
    # Made-up lists: woods and fruits never share a product, and water is in all of them.
    rng = np.random.default_rng(1)
    families = [[f"{kind} {i}" for i in range(8)] for kind in ("Wood", "Fruit")]
    rows = [(", ".join(["AQUA", *rng.permutation(families[i % 2])[:5]]) + " , ",) for i in range(800)]
    found = ingredients.embedded_ingredients(spark.createDataFrame([*rows, (None,), (" ",)], "ingredients string")).toPandas().set_index("ingredient")
    assert len(found) == 17 and found.products["aqua"] == 800
    unit = {name: np.array(v) / np.linalg.norm(v) for name, v in found.vector.items() if name != "aqua"}
    for name, vector in unit.items():
        nearest = max((other for other in unit if other != name), key=lambda other: unit[other] @ vector)
        assert nearest.split()[0] == name.split()[0]


@pytest.mark.parametrize("text", [None, " , "])
def test_no_ingredients_give_no_embeddings(spark, text):
    assert ingredients.embedded_ingredients(spark.createDataFrame([(text,)], "ingredients string")).collect() == []

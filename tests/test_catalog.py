"""Product extraction: parser rules on hand-written pages, then invariants on the odd tables."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopscope.operators import html_fields as hf
from shopscope.plans import catalog, loading

# Hand-written pages made up for these tests.
SINGLE = """<html><body>
<h1 class="x" itemprop="name">\n\t Rose &amp; <b>Oud</b>&nbsp;</h1>
<h1 itemprop="name">second</h1>
<div class="price   price_redesign" id="PDP_productPrice"> &pound;42.00 </div>
<script>var s = "<p>not a paragraph</p>";</script>
<h3 id="product_ingredients">Ingredients</h3>
<p> Alcohol, Aqua, Limonene
<p>second para</p>
</body></html>"""

RANGE = """<div><h2 class="mb-1 font-semibold"><span>x</span><a href="/b"> Brand </a></h2>
<h1 class="text-xl font-light"> Eau de test </h1>
<div class="flex text-red-500"><span data-test-id="product-price-discount-min"> £10.00</span>
<span data-test-id="product-price-discount-max">£20.00 </span></div>
<div data-test-id="accordion-Ingredients-content"><p>Aqua</p></div></div>"""


def test_single_price_fields():
    f = hf.single_price_fields(SINGLE)
    assert f["product_name"] == "Rose & Oud"
    assert f["price"] == "£42.00"
    # The script's <p> is text; the unclosed <p> runs on to its parent's end.
    assert f["ingredients"] == "Alcohol, Aqua, Limonene\nsecond para"


def test_single_price_sentinels():
    f = hf.single_price_fields("<h1>no itemprop</h1><div class='price'>1</div><p>x</p>")
    assert f == {
        "product_name": hf.NAME_MISSING,
        "product_description": None,
        "price": hf.PRICE_MISSING,
        "ingredients": hf.INGREDIENTS_SECTION_MISSING,
    }
    assert hf.single_price_fields(None)["product_name"] == hf.NAME_MISSING
    assert hf.single_price_fields('<h1 itemprop="name"></h1>')["product_name"] == ""


def test_price_range_fields():
    f = hf.price_range_fields(RANGE)
    assert f == {
        "product_name": "Brand",
        "product_description": "Eau de test",
        "price": " £10.00 - £20.00 ",
        "ingredients": "Aqua",
    }


def test_price_range_sentinels():
    page = '<h2 class="font-semibold">plain</h2><div class="text-red-500"><span data-test-id="product-price-discount-min">1</span></div><div data-test-id="accordion-Ingredients-content"></div>'
    f = hf.price_range_fields(page)
    assert f["product_name"] == hf.NAME_MISSING
    assert f["price"] == hf.PRICE_MISSING
    assert f["ingredients"] == hf.INGREDIENTS_MISSING
    assert f["product_description"] == hf.DESCRIPTION_MISSING
    assert hf.price_range_fields("")["price"] == hf.PRICE_DIV_MISSING


def test_whole_class_list_must_match_when_selector_has_space():
    assert hf.price_range_fields('<h1 class="text-xl">a</h1>')["product_description"] == hf.DESCRIPTION_MISSING
    assert hf.price_range_fields('<h1 class="font-light  text-xl">a</h1>')["product_description"] == hf.DESCRIPTION_MISSING
    assert hf.price_range_fields('<h1 class="text-xl  font-light">a</h1>')["product_description"] == "a"


def test_catalog_accounts_for_every_page(spark, odd, tmp_path):
    products, rejects = catalog.build_catalog(spark, odd, str(tmp_path / "cat"))
    pages = spark.read.parquet(f"{odd}/product_pages.parquet")
    assert products.count() + rejects.count() == pages.count()
    assert products.join(rejects, "page_id").count() == 0
    for c in ["product_name", "price", "ingredients"]:
        assert products.where(F.col(c).isNull()).count() == 0
    assert products.where((F.col("layout") == "price_range") & F.col("product_description").isNull()).count() == 0


def test_udf_matches_local_parse(spark, odd):
    got = {r.page_id: tuple(r)[1:] for r in catalog.extract_price_range_products(spark, odd).collect()}
    pages = catalog.pages_with_layout(spark, odd).where("status_code = 200 AND layout = 'price_range'").toPandas()
    for row in pages.itertuples():
        f = hf.price_range_fields(row.html)
        assert got[row.page_id] == (row.url, f["product_name"], f["product_description"], f["price"], f["ingredients"])


def test_long_pages_are_not_all_copied_at_once():
    # Made-up pages: a product name in front of a long text.
    page = '<h1 itemprop="name">Rose</h1>' + "x" * 500_000
    layout, html = pa.array(["single_price"] * 60 + [None]), pa.array([page] * 60 + [None])
    tracemalloc.start()
    found = hf.extract(layout, html).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [f["product_name"] for f in found] == ["Rose"] * 60 + [None]
    assert most < len(page) * 10


def test_rejects_are_non_200(spark, odd):
    r = catalog.page_rejects(spark, odd)
    assert r.where("status_code = 200").count() == 0


def test_export_round_trip(spark, odd, tmp_path):
    back = catalog.export_products_csv(spark, odd, str(tmp_path / "exp"))
    direct = catalog.products_of(catalog.pages_with_layout(spark, odd)).select(*catalog.PRODUCT_COLUMNS)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_products_without_a_known_layout_are_exported(spark, odd, tmp_path):
    base = str(tmp_path / "tables")
    pages = spark.read.parquet(f"{odd}/product_pages.parquet").where("status_code = 200").limit(20)
    # Made up for the test: a retailer that is not listed, none at all, and one with a layout of its own.
    retailers = spark.read.parquet(f"{odd}/retailers.parquet")
    strange = [pages.limit(1).withColumns({"page_id": F.lit(-i).cast("long"), "retailer_id": F.lit(r).cast(pages.schema["retailer_id"].dataType)}) for i, r in enumerate((-7, None, -8), 1)]
    for page in strange:
        pages = pages.unionByName(page)
    pages.write.parquet(f"{base}/product_pages.parquet")
    own = retailers.limit(1).withColumns({"retailer_id": F.lit(-8).cast(retailers.schema["retailer_id"].dataType), "layout": F.lit("auction")})
    retailers.unionByName(own).write.parquet(f"{base}/retailers.parquet")
    back = catalog.export_products_csv(spark, base, str(tmp_path / "out"))
    assert back.count() == 23
    assert {r.page_id: r.layout for r in back.where("page_id < 0").collect()} == {-1: None, -2: None, -3: "auction"}


def test_salary_csv_round_trip(spark, odd, tmp_path):
    back = loading.load_salary_csv(spark, odd, str(tmp_path / "sal"))
    src = spark.read.parquet(f"{odd}/salary_reports.parquet")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_load_sessions_is_idempotent(spark, odd, tmp_path):
    out = loading.load_sessions(spark, odd, str(tmp_path / "s1"))
    raw = spark.read.parquet(f"{odd}/web_sessions.parquet")
    assert out.count() == raw.select("session_id").distinct().count()
    again = loading.write_session_table(out, str(tmp_path / "s2"))
    assert again is None
    second = spark.read.parquet(str(tmp_path / "s2"))
    assert second.exceptAll(out).count() == 0 and out.exceptAll(second).count() == 0
    assert out.where(F.isnan("ExitRates")).count() == 0


@pytest.mark.parametrize("bad", ["salary_reports"])
def test_declared_schema_mismatch_fails(spark, odd, bad):
    from shopscope.sources.tables import SchemaMismatch, check_schema, WEB_SESSIONS

    with pytest.raises(SchemaMismatch):
        check_schema(spark.read.parquet(f"{odd}/{bad}.parquet"), WEB_SESSIONS, bad)


def test_rejects_match_sql(spark, odd):
    from shopscope.plans import reference_sql
    from tests.oracle import assert_same

    assert_same(catalog.page_rejects(spark, odd), odd, reference_sql("page_rejects"))


def test_csv_reader_fails_on_rows_that_do_not_parse(spark, tmp_path):
    from shopscope.sources.csv_files import read_text_csv
    from shopscope.sources.tables import SALARY_REPORTS

    path = tmp_path / "bad"
    path.mkdir()
    header = ",".join(f.name for f in SALARY_REPORTS.fields)
    # A made-up export line whose salary is not a number.
    (path / "part-0.csv").write_text(header + "\n1,2024,Data Analyst,Full-Time,Entry,Junior,lots,USD,1,US,US,M\n")
    with pytest.raises(Exception):
        read_text_csv(spark, str(path), SALARY_REPORTS).collect()


def test_parser_lowercases_tags_and_decodes_attribute_entities():
    # Made-up markup: upper-case tags, an entity inside an attribute, a stray end tag.
    page = '<H1 ITEMPROP="name">A&eacute;</H1></span><div class="price&#32;price_redesign" id="PDP_productPrice">1</div>'
    f = hf.single_price_fields(page)
    assert f["product_name"] == "Aé"
    assert f["price"] == "1"

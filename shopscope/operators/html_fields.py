"""Product fields from stored HTML pages.

Each page is parsed once, inside an Arrow UDF, with the
standard library's lenient ``html.parser``; the helper builds a small element
tree and answers the few selector questions a retailer layout needs.  The
rest of the job (status gate, layout lookup, CSV output) is built-in Spark.

Parsing rules: tag and attribute names are lower-cased, entities are decoded,
``<script>`` and ``<style>`` content is raw text, an end tag closes the nearest
open element of that name (and anything opened inside it), a stray end tag is
ignored, and an unclosed element such as ``<p>`` runs to its parent's end.
An element's text joins all text inside it.  A selector's class matches one
class token, or the whole class list when it contains a space.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

# Text used when a product element is absent (as the product exports spell it).
NAME_MISSING = "Product name not found"
PRICE_MISSING = "Price not found"
PRICE_DIV_MISSING = "Price div not found"
DESCRIPTION_MISSING = "Product description not found"
INGREDIENTS_SECTION_MISSING = "Ingredients section not found."
INGREDIENTS_MISSING = "Ingredients not found"


class Element:
    __slots__ = ("tag", "attrs", "children", "index")

    def __init__(self, tag: str, attrs: dict, index: int):
        self.tag, self.attrs, self.children, self.index = tag, attrs, [], index

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, -1)
        self.stack = [self.root]
        self.elements: list[Element] = []

    def _add(self, tag, attrs) -> Element:
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, len(self.elements))
        self.stack[-1].children.append(el)
        self.elements.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> _TreeBuilder:
    b = _TreeBuilder()
    if html:
        b.feed(html)
        b.close()
    return b


def _class_matches(value: str, wanted: str) -> bool:
    tokens = value.split()
    return wanted in tokens or " ".join(tokens) == wanted


def matches(el: Element, tag: str, **attrs: str) -> bool:
    if el.tag != tag:
        return False
    for name, want in attrs.items():
        key = "class" if name == "class_" else name.replace("_", "-")
        if key not in el.attrs:
            return False
        if key == "class":
            if not _class_matches(el.attrs[key], want):
                return False
        elif el.attrs[key] != want:
            return False
    return True


def find(elements, tag: str, **attrs: str) -> Element | None:
    for el in elements:
        if matches(el, tag, **attrs):
            return el
    return None


def stripped(el: Element | None, missing: str) -> str:
    return missing if el is None else el.text().strip()


def single_price_fields(html: str | None) -> dict:
    """Name, price and ingredients of a single-price page."""
    doc = parse(html)
    els = doc.elements
    name = find(els, "h1", itemprop="name")
    price = find(els, "div", class_="price price_redesign", id="PDP_productPrice")
    heading = find(els, "h3", id="product_ingredients")
    if heading is None:
        ingredients = INGREDIENTS_SECTION_MISSING
    else:
        para = find(els[heading.index + 1 :], "p")
        ingredients = stripped(para, INGREDIENTS_SECTION_MISSING)
    return {
        "product_name": stripped(name, NAME_MISSING),
        "product_description": None,
        "price": stripped(price, PRICE_MISSING),
        "ingredients": ingredients,
    }


def price_range_fields(html: str | None) -> dict:
    """Name, description, price range and ingredients of a price-range page."""
    doc = parse(html)
    els = doc.elements
    heading = find(els, "h2", class_="font-semibold")
    link = find(heading.descendants(), "a") if heading is not None else None
    description = find(els, "h1", class_="text-xl font-light")
    box = find(els, "div", class_="text-red-500")
    if box is None:
        price = PRICE_DIV_MISSING
    else:
        lo = find(box.descendants(), "span", data_test_id="product-price-discount-min")
        hi = find(box.descendants(), "span", data_test_id="product-price-discount-max")
        price = f"{lo.text()} - {hi.text()}" if lo is not None and hi is not None else PRICE_MISSING
    section = find(els, "div", data_test_id="accordion-Ingredients-content")
    if section is None:
        ingredients = INGREDIENTS_SECTION_MISSING
    else:
        ingredients = stripped(find(section.descendants(), "p"), INGREDIENTS_MISSING)
    return {
        "product_name": stripped(link, NAME_MISSING),
        "product_description": stripped(description, DESCRIPTION_MISSING),
        "price": price,
        "ingredients": ingredients,
    }


LAYOUT_PARSERS = {"single_price": single_price_fields, "price_range": price_range_fields}

FIELDS = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("ingredients", T.StringType()),
    ]
)


def extract(layout: pa.Array, html: pa.Array) -> pa.Array:
    """The fields of each page.  Only one page at a time becomes Python text, as pages may be long."""
    rows = []
    for lay, page in zip(layout, html, strict=True):
        fn = LAYOUT_PARSERS.get(lay.as_py())
        rows.append(fn(page.as_py()) if fn else dict.fromkeys(FIELDS.names))
    return pa.array(rows, pa.struct([(name, pa.string()) for name in FIELDS.names]))


_extract = F.arrow_udf(extract, FIELDS)


def product_fields(layout: Column, html: Column) -> Column:
    """Struct of product_name, product_description, price, ingredients for the page's layout."""
    return _extract(layout, html)

"""Spot signatures against a plain version with sets of words."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shopscope.llm.spot_signatures import ANCHORS, _word_hashes, fingerprint, jaccard, likeness, spot_signatures
from tests.llm.conftest import ODD_ROWS, WORDS

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts: anchors at both ends, in a row, alone and missing, and a text over a megabyte.
TEXTS = [
    "", "The", "of the", "?!", "Cat", "the cat sat on the mat with a hat", "The CAT sat, on the mat... with a hat!", "cat sat mat hat the",
    " ".join(w + (" of" if i % 3 else "") for i, w in enumerate(WORDS)), " ".join(WORDS[:50]) + " the " + " ".join(WORDS[50:90]),
    "la " + " the ".join(WORDS * 500), "für ê und é",
]


def plain_spots(text: str) -> set:
    words = [w.decode() for w in WORD.findall(text.encode().lower())]
    spots = set()
    for i in range(-1, len(words)):
        if i < 0 or words[i] in ANCHORS:
            chain = [w for w in words[i + 1 : i + 400] if w not in ANCHORS][:2]
            if chain:
                spots.add(("" if i < 0 else words[i], *chain))
    return spots or ({text.lower()} if text else set())


def test_signatures_stand_for_plain_spots():
    signatures, owner = spot_signatures([t.encode() for t in TEXTS], np.sort(_word_hashes(ANCHORS)))
    found = [set(signatures[owner == i].tolist()) for i in range(len(TEXTS))]
    wanted = [plain_spots(t) for t in TEXTS]
    assert [len(s) for s in found] == [len(s) for s in wanted]
    for i, k in combinations(range(len(TEXTS)), 2):
        assert len(found[i] & found[k]) == len(wanted[i] & wanted[k])


def test_likeness_is_jaccard(spark):
    pairs = [(a, b) for a in TEXTS for b in TEXTS if len(a + b) < 100_000]
    table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    for r in table.select("a", "b", likeness(F.col("x"), F.col("y")).alias("all"), likeness(F.col("x"), F.col("y"), 0.5).alias("near")).collect():
        a, b = plain_spots(r.a), plain_spots(r.b)
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert r["all"] == want and r.near == (want if want >= 0.5 else 0)


def test_odd_rows(spark, odd_docs, no_docs):
    found = odd_docs.select("doc_id", fingerprint(F.col("text")).alias("print")).collect()
    assert len(found) == len(ODD_ROWS)
    prints = {r.doc_id: r.print for r in found}
    assert prints[1] == prints[2] == prints[3] and prints[5] == prints[6] == "" != prints[7]
    assert jaccard([prints[1], prints[5]], [prints[2], prints[7]]).tolist() == [1, 0]
    assert no_docs.select(fingerprint(F.col("text"))).count() == 0

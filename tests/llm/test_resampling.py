"""Importance resampling against a plain version that spells out every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from shopscope.llm import resampling
from tests.llm.conftest import ODD_ROWS, WORDS

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text: str | None) -> list[bytes]:
    words = WORD.findall((text or "").encode().lower())
    return [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crcs_of_runs_equal_those_of_their_bytes():
    # Made-up texts: no words, one very long word, and separators at both ends.
    texts = ["", "...", "One", "  Ab c-D,é 9 ", "x" * 100_000 + " y z " + "w" * 63 + " " + "v" * 64, "last one here"]
    crcs, owner, words = resampling.run_crcs([t.encode() for t in texts])
    wanted = Counter((row, zlib.crc32(run)) for row, text in enumerate(texts) for run in plain_runs(text))
    assert Counter(zip(owner.tolist(), crcs.tolist(), strict=True)) == wanted
    assert words.tolist() == [0, 0, 1, 5, 5, 3]


def test_draw_equals_plain_version(spark, odd_docs, no_docs):
    extra = [(100 + i, " ".join(WORDS[i : i + 20 + i % 7])) for i in range(80)]
    docs = odd_docs.select("doc_id", "text", "score").union(spark.createDataFrame(extra, "doc_id long, text string").selectExpr("doc_id", "text", "'x'"))
    items = [("a", " ".join(WORDS[10:40])), ("b", None), ("c", "Two, words")]
    rows = [*ODD_ROWS, *extra]

    def count(texts):
        found = np.zeros(resampling.BUCKETS, int)
        for text in texts:
            for run in plain_runs(text):
                found[zlib.crc32(run) % resampling.BUCKETS] += 1
        return found.tolist()

    s, t = count(text for _, text in rows), count(text for _, text in items)
    all_s, all_t = sum(s), sum(t)
    scored = []
    for doc_id, text in rows:
        buckets = [zlib.crc32(run) % 10_000 for run in plain_runs(text)]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(WORD.findall((text or "").encode())), len(buckets), weight, score))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = {r[0]: place for place, r in enumerate(able[: 25 * len(able) // 100], 1)}
    found = resampling.resample(docs, spark.createDataFrame(items, "item_id string, text string"), percent=25)
    assert Counter(map(tuple, found.collect())) == Counter((*r, drawn.get(r[0])) for r in scored)
    assert len(drawn) == 21


def test_empty_tables(spark, odd_docs, no_docs):
    assert resampling.resample(no_docs, no_docs).count() == 0
    assert resampling.resample(odd_docs, no_docs).where("rank is null").count() == len(ODD_ROWS)

"""Operators on single texts against plain versions, over odd and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscope.llm import decontamination, licences, packing, quality, runs, sharding, token_counts
from shopscope.llm.bpe import encoder, vocabulary
from shopscope.llm.tables import default_tokenizer
from tests.llm.conftest import ODD_ROWS, WORDS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_encoder_equals_tokenizer(tokenizer):
    # Made-up strings that meet the rules of the split pattern.
    texts = ["'s''s ,'s\n's 're'rex   ", "a  b\t\tc \n d'", "it'll've 12'd", "　x  y", "<|endoftext|>", "日本語 текст ٣٤", "", " \n"]
    ids = encoder(vocabulary(default_tokenizer())).ids(texts)
    assert [i.tolist() for i in ids] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_counts(spark, odd_docs, no_docs, tokenizer):
    found = token_counts.count_tokens(odd_docs, default_tokenizer(), limit=5).collect()
    want = []
    for doc_id, text in ODD_ROWS:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 5))
    assert Counter(map(tuple, found)) == Counter(want)
    assert token_counts.count_tokens(no_docs, default_tokenizer()).count() == 0


def test_packing_places_every_token_once(spark, odd_docs, no_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, default_tokenizer(), capacity=100).collect()
    wanted = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in ODD_ROWS)
    single = {i for i, n in Counter(i for i, _ in ODD_ROWS).items() if n == 1}
    for (doc_id, ids), _ in wanted.items():
        if doc_id in single:
            pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
            assert [i for r in pieces for i in r.ids] == list(ids)
            assert all(r.length == 100 for r in pieces[1:])
            assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    total = sum(len(ids) * n for (_, ids), n in wanted.items())
    assert sum(sequences.values()) == total and max(sequences.values()) <= 100
    assert len(sequences) <= -(-total // 100) + 1
    assert packing.pack_documents(no_docs, default_tokenizer()).count() == 0


def test_shards_differ_by_one_row_and_few_rows_move(spark):
    rows = spark.range(5000).selectExpr("if(id < 1500, 7, id) as doc_id", "id as row").checkpoint()
    few, more = ({r.row: r for r in sharding.assign_shards(rows, "doc_id", n).collect()} for n in (10, 11))
    for found, n in ((few, 10), (more, 11)):
        sizes = Counter(r.shard for r in found.values())
        assert len(sizes) == n and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(r.shard, r.slot) for r in found.values()} == {(s, i) for s, size in sizes.items() for i in range(size)}
    spread = [r for r in few if r >= 1500]
    assert sum(few[r].shard != more[r].shard for r in spread) < 0.5 * len(spread)
    assert sharding.assign_shards(rows.limit(0).checkpoint(), "doc_id", 3).count() == 0


def test_columns_of_any_name_survive_placing(spark):
    names = ["_part", "_rank", "_number", "_shared", "_arc", "row", "run", "part", "number", "shared", "rank", "shard", "slot", "offset", "length"]
    rows = spark.range(60).select(F.col("id").alias("doc_id"), *(F.when(F.col("id") >= 0, 7).alias(name) for name in names)).checkpoint()
    sharded = sharding.assign_shards(rows, "doc_id", 4)
    packed = packing.pack(rows, ["doc_id"], capacity=20)
    sizes = []
    for found, new in ((sharded, ["slot", "shard"]), (packed, ["sequence_id", "offset"])):
        old = [name for name in rows.columns if name not in new]
        assert found.columns == [*old, *new]
        values = [r.asDict() for r in found.collect()]
        assert sorted(r["doc_id"] for r in values) == [*range(60)] and all(r[name] == 7 for r in values for name in old[1:])
        sizes.append(Counter(Counter(r["shard" if "shard" in new else "sequence_id"] for r in values).values()))
    assert sizes == [{15: 4}, {2: 30}]


def test_large_runs_are_ranked_in_more_parts(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2900, 5).otherwise(3).alias("length")).checkpoint()

    def filled(part_rows):
        placed = runs.place_by_rank(rows, F.col("length"), ["doc_id"], lambda counts: packing.match_runs(counts, 13), part_rows)
        found = placed.groupBy("number").agg(F.sort_array(F.collect_list("row.length")).alias("lengths")).collect()
        return Counter(tuple(r.lengths) for r in found)

    assert filled(2) == filled(10**6) and sum(filled(2).values()) == 1450


def test_contamination_equals_brute_force(spark, odd_docs, no_docs):
    items = [("a", " ".join(WORDS[10:40]).upper()), ("b", "Two, WORDS!"), ("c", None), ("d", ""), (None, " ".join(WORDS[30:50])), ("a", "x y")]
    table = spark.createDataFrame(items, "item_id string, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = Counter()
    for doc_id, text in ODD_ROWS:
        words = split.findall((text or "").lower())
        hit, ids = set(), set()
        for item, body in items:
            own = split.findall((body or "").lower())
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words)):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(item or "")
        want[(doc_id, len(words), len(hit), tuple(sorted(ids)))] += 1
    for splits in (1, 5):
        found = decontamination.find_contamination(odd_docs, table, "shared", splits=splits).select("doc_id", "shared.*").collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == want
    clean = Counter()
    for (doc_id, n_words, n_hit, _), rows in want.items():
        clean[doc_id] += rows * (n_hit == 0 or 20 * n_hit < n_words)
    kept = decontamination.drop_contaminated_texts(odd_docs, table)
    assert kept.columns == odd_docs.columns and Counter(r.doc_id for r in kept.collect()) == +clean
    assert decontamination.drop_contaminated_texts(odd_docs, table.limit(0)).count() == len(ODD_ROWS)
    assert decontamination.find_contamination(no_docs, table).count() == 0


def test_quality_separates_held_out_texts(spark, odd_docs, no_docs):
    # Made-up texts: plain ones are good, shouted ones bad.
    rows = [(i, " ".join(WORDS[i : i + 30]) if i % 4 else "!! ".join(WORDS[i : i + 30]).upper()) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, quality long")
    model = quality.train(docs, marks)
    assert {r.doc_id for r in quality.drop_bad_texts(docs, model).collect()} == {i for i, _ in rows if i % 4}
    scored = odd_docs.select(quality.score(odd_docs.text, model).alias("s")).collect()
    assert len(scored) == len(ODD_ROWS) and all(0 <= r.s <= 1 for r in scored)
    unlabelled = quality.train(no_docs, marks)
    assert quality.drop_bad_texts(odd_docs, unlabelled).columns == odd_docs.columns


def test_licences(spark, odd_docs):
    # Made-up notices: exact, reworded a little, and only related words.
    rows = [(1, "code\nReleased under the MIT License.\nmore"), (2, "licensed under the apache license version 2.0"), (3, "The license was released."), (4, None)]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].licence, found[1].dice, found[1].licences) == ("MIT", 1.0, ["MIT"])
    assert found[2].licence == "Apache-2.0" and found[3].licence is None and found[4].licences == []
    assert licences.scan_licences(odd_docs).count() == len(ODD_ROWS)


def plain_licences(text: str) -> dict[str, float]:
    """The best Dice coefficient of each licence over all runs of words between two bigrams of a template."""
    words = licences.template_words(text)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    found = {}
    for licence, template in licences.TEMPLATES:
        wanted = set(licences.template_bigrams(template))
        names = set(licences.template_words(template)).intersection(licences.NAMING_WORDS)
        places = [i for i, pair in enumerate(pairs) if pair in wanted]
        for first in places:
            for last in places:
                run = set(pairs[first : last + 1])
                dice = 2 * len(run & wanted) / (len(run) + len(wanted))
                if run and dice >= 0.8 and names == set(words[first : last + 2]).intersection(licences.NAMING_WORDS):
                    found[licence] = max(found.get(licence, 0), dice)
    if "BSD-3-Clause" in found:
        found.pop("BSD-2-Clause", None)
    return found


def test_licence_notices_among_other_words(spark):
    # Made up for the test.
    permission = next(text for _, text in licences.TEMPLATES if text.startswith("Permission is"))
    bsd, third = (next(text for _, text in licences.TEMPLATES if text.startswith(start)) for start in ("Redistribution", "Neither"))
    notices = {
        "Copyright 2020 Example Inc. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "The tool, available under the MIT License, reads tables.": "MIT",
        "This work is licensed under the GNU General\nPublic License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "We say that " + permission.replace(" of this software", "\n * of this fine software") + " keep this notice.": "MIT",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "Our texts are licensed under CC BY-NC 4.0 until further notice": "CC-BY-NC-4.0",
        f"{bsd}\n1. Redistributions of source code keep this notice.\n2. So do binaries.": "BSD-2-Clause",
        f"{bsd}\n1. Redistributions of source code keep this notice.\n2. So do binaries.\n3. {third}": "BSD-3-Clause",
        "This project is licensed under the terms of the ISC license.": "ISC",
        # Phrases that notices of several licences share name none of them.
        "This project is licensed under the terms of the GPL license.": None,
        "This project is licensed under the terms of the Example license.": None,
        "In short, this project is licensed under the terms of the Example Public License, which is our own.": None,
        "See SPDX-License-Identifier: Zlib for the part that packs files": None,
    }
    around = ["{}", "Read this first.\n{}\nThen go on with the next part.", "The parser is small. {} It has no other parts."]
    texts = [(form.format(notice), licence) for notice, licence in notices.items() for form in around]
    texts.append(("// Some code of ours. SPDX-License-Identifier: MIT and SPDX-License-Identifier: Apache-2.0 hold here", "Apache-2.0"))
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    for i, (text, licence) in enumerate(texts):
        wanted = plain_licences(text)
        assert set(found[i].licences) == set(wanted) and (found[i].dice or 0) == max(wanted.values(), default=0), text
        assert licence in wanted if licence else not wanted, text
        assert len(wanted) == (licence is not None) or i == len(texts) - 1

"""Operators that compare texts with each other, against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from shopscope.llm import chat, exact_dedup, near_dedup, substring_dedup
from shopscope.llm.bpe import encoder, vocabulary
from shopscope.llm.components import connect
from shopscope.llm.exact_dedup import CuckooShard
from shopscope.llm.tables import default_tokenizer
from tests.llm.conftest import ODD_ROWS, WORDS


def test_cuckoo_shard_adds_removes_and_grows():
    shard, digests = CuckooShard(1), [sha256(bytes([i % 256, i // 256])).digest() for i in range(2000)]
    for i, digest in enumerate(digests):
        shard.add(digest, (i, i), 2)
    for i, digest in enumerate(digests):
        shard.add(digest, (0, 0), -2 if i % 2 else -1)
    shard.add(sha256(b"unknown").digest(), (0, 0), -1)
    assert {e[0]: (e[1], e[2]) for e in shard.live()} == {d: ((i, i), 1) for i, d in enumerate(digests) if i % 2 == 0}


def test_index_removes_what_it_was_given(spark):
    texts = spark.createDataFrame([(b"a" * 32, 5, 1), (b"a" * 32, 3, 2), (b"b" * 32, 4, 3)], "digest binary, id long, row long")
    index = exact_dedup.update_index(None, texts, 4)
    left = exact_dedup.live_digests(exact_dedup.update_index(index, texts.where("id != 3"), 4, remove=True)).collect()
    assert [(bytes(r.digest), r["first"].id, r["count"]) for r in left] == [(b"a" * 32, 3, 1)]


def test_equal_texts(spark, odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in ODD_ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = exact_dedup.group_equal_texts(odd_docs).collect()
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(sha256(t.encode()).hexdigest() for t in groups)
    kept = exact_dedup.drop_equal_texts(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 8, 9, 10]
    assert exact_dedup.drop_equal_texts(no_docs).count() == 0


def test_near_texts(spark, odd_docs, no_docs):
    prints = {i: int(near_dedup.simhash([(t or "").encode()])[0]) for i, t in ODD_ROWS if i is not None}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = min(root[a], root[b])
    found = [r for r in near_dedup.group_near_texts(odd_docs).collect() if r.doc_id is not None]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    kept = near_dedup.drop_near_texts(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert near_dedup.drop_near_texts(no_docs).count() == 0
    with pytest.raises(ValueError):
        near_dedup.link_fingerprints(spark.range(1).withColumnRenamed("id", "print"), 3)


def test_full_buckets_link_the_same(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 1 << 62))
    prints = np.unique(np.array([centre ^ sum(1 << int(b) for b in rng.integers(0, 64, 3)) for _ in range(60)], np.uint64))

    def pairs():
        return {frozenset(p) for part in near_dedup.link_variants(prints, (), 0, 2) for p in part.tolist()}

    def groups(links):
        root = {int(p): int(p) for p in prints}
        for _ in root:
            for a, b in map(tuple, links):
                root[a] = root[b] = min(root[a], root[b])
        return root

    whole = groups(pairs())
    monkeypatch.setattr(near_dedup, "VARIANTS", 5000)
    assert groups(pairs()) == whole


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5)]
    found = {r.a: r.b for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 1000 for i in range(1001, 1100)}


@pytest.mark.parametrize("part", [2000, 1])
def test_repeated_passages(spark, odd_docs, no_docs, monkeypatch, part):
    monkeypatch.setattr(substring_dedup, "PART_STRINGS", part)
    texts = [(i if i is not None else 10**9, (t or "").encode().split()) for i, t in ODD_ROWS]
    first = {}
    for i, words in sorted(texts, key=lambda x: x[0]):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    want = Counter()
    for (i, words), (doc_id, _) in zip(texts, ODD_ROWS, strict=True):
        keep = [True] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                keep[k : k + 50] = [False] * 50
        kept = [w for w, k in zip(words, keep, strict=True) if k]
        want[(doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode())] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeats(odd_docs).collect())) == want
    assert substring_dedup.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("one_part", [True, False])
def test_chat_tree_emits_shared_turns_once(spark, one_part):
    # Made-up chat turns, some of which say the template's own marks.
    marks = "\\### user: </turn>\n### <|endoftext|> \\"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", marks), (2, 0, "user", "hi"), (2, 1, "assistant", None), (2, 2, None, WORDS[0]), (3, 0, "user", "hi"), (4, 0, "a:b", marks), (4, 0, "a:b", marks)]
    rows += [(i, turn, role, text) for i in range(5, 40) for turn, role, text in ((0, "user", "hi"), (1, "assistant", marks), (2, "user", "more"))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(one_part).lower())
    try:
        tree = chat.prefix_tree(table, default_tokenizer())
        branches = tree.collect()
        found = {r.conv_id: r for r in chat.read_back(tree, default_tokenizer()).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (len({b.part for b in branches}) == 1) == one_part
    if one_part:
        assert sum(len(b.turns) for b in branches) == 7
    streams = {}
    for branch in sorted(branches, key=lambda b: (b.part, b.number)):
        stream = streams.setdefault(branch.part, [])
        assert branch.start == len(stream) and branch.position == sum(a.end - a["first"] for a in branch.attends)
        stream += branch.ids
        whole = [i for a in branch.attends for i in stream[a["first"] : a.end]] + branch.ids
        assert encoder(vocabulary(default_tokenizer())).text(whole) == found[branch.conv_id].formatted
    assert sorted(found) == list(range(1, 40))
    for conv_id, row in found.items():
        said = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        assert list(map(tuple, row.said)) == said
        assert "".join(row.learned) == "".join(t for r, t in said if r == "assistant")


def test_chat_tree_of_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.prefix_tree(table, default_tokenizer()), default_tokenizer()).count() == 0

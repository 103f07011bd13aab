"""Fingerprints of texts from spots: short chains of content words that follow very common words.

Common words stand in running text but hardly in menus, notices or lists, so a fingerprint
tells what a text says and not what surrounds it.  It is a set, and two texts are as alike as
the Jaccard coefficient of their sets.  Sets whose sizes differ too much can't be alike, so
pairs are told apart by size before any signature is compared.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shopscope.llm.decontamination import lower_words
from shopscope.llm.spans import blocks, mix, span_hashes

#: Content words in a chain.
CHAIN_WORDS = 2
#: Common words of English, German, French and Spanish that a chain may follow.
ANCHORS = """
a an and are as at be by for from in is it of on that the this to was with
als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
al con del el es las lo los no para por se su una y
""".split()


def _word_hashes(words: list[str]) -> np.ndarray:
    return lower_words([" ".join(words).encode()]).hashes()


def spot_signatures(texts: list[bytes], anchors: np.ndarray, chain: int = CHAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signatures of each text as 32-bit numbers in order, and the text that each is from.

    The start of a text counts as an anchor.  A chain at the end may be shorter.  A text
    without content words has itself as its only signature, an empty one has none.
    """
    words = lower_words(texts)
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(texts)), words.counts())
    common = np.isin(hashes, anchors)
    content = np.flatnonzero(~common)
    # Where chains start: behind each anchor, and at the first word of each text.
    spots = np.flatnonzero(common)
    texts_with_words = np.flatnonzero(words.counts())
    behind = np.concatenate([spots + 1, words.firsts[texts_with_words]])
    text = np.concatenate([owner[spots], texts_with_words])
    signatures = np.concatenate([hashes[spots], np.zeros(len(texts_with_words), np.uint64)])
    at = np.searchsorted(content, behind)
    found = np.zeros(len(at), bool)
    for place in range(chain):
        word = np.append(content, len(hashes))[np.minimum(at + place, len(content))]
        inside = word < words.firsts[text + 1]
        found |= inside
        signatures = mix(signatures) + np.where(inside, np.append(hashes, 0)[word], 0).astype(np.uint64)
    signatures, text = signatures[found], text[found]
    sizes = np.array([len(t) for t in texts], np.int64)
    bare = np.setdiff1d(np.flatnonzero(sizes), text)
    starts = (np.cumsum(sizes + 1) - sizes - 1)[bare]
    whole = span_hashes(np.frombuffer(words.data, np.uint8), starts, starts + sizes[bare])
    keys = np.concatenate([text, bare]).astype(np.uint64) << np.uint64(32) | mix(np.concatenate([signatures, whole])) >> np.uint64(32)
    keys = np.unique(keys)
    return keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)


def fingerprints(texts: pa.Array, anchors: list[str] | None = None, chain: int = CHAIN_WORDS) -> list[str]:
    """The spot signatures of each whole text as Base64; null counts as empty.  For use inside a task."""
    common, out = np.sort(_word_hashes(anchors or ANCHORS)), []
    for _, rows in blocks(texts):
        signatures, owner = spot_signatures(rows, common, chain)
        data, edges = signatures.astype("<u4").tobytes(), 4 * np.searchsorted(owner, np.arange(len(rows) + 1))
        out += [b64encode(data[a:b]).decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    return out


def fingerprint(text: Column, anchors: list[str] | None = None, chain: int = CHAIN_WORDS) -> Column:
    """The spot signatures of a whole text as Base64; null counts as empty.

    Letters A-Z count as lower case and everything but letters and digits is passed over, so equal
    texts have equal fingerprints, and so do those that differ in spacing and punctuation only.
    """

    @F.arrow_udf(StringType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, anchors, chain), pa.string())

    return prints(text.cast("string"))


def jaccard(left: list[str], right: list[str], least: float = 0.0) -> np.ndarray:
    """How alike the fingerprints of each pair are, from 0 to 1; pairs that can't reach ``least`` count as 0."""
    sizes = np.array([[3 * len(a) // 4 - a.count("=", -2), 3 * len(b) // 4 - b.count("=", -2)] for a, b in zip(left, right, strict=True)]).reshape(-1, 2) // 4
    most = sizes.max(1)
    out = (most == 0).astype(float)
    near = np.flatnonzero((sizes.min(1) > 0) & (sizes.min(1) >= least * most))
    if len(near):
        both = []
        for side, counts in ((left, sizes[near, 0]), (right, sizes[near, 1])):
            signatures = np.frombuffer(b"".join(b64decode(side[i]) for i in near.tolist()), "<u4").astype(np.uint64)
            both.append(np.repeat(near, counts).astype(np.uint64) << np.uint64(32) | signatures)
        keys = np.sort(np.concatenate(both))
        shared = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64), minlength=len(left))[near]
        out[near] = shared / (sizes[near].sum(1) - shared)
    return np.where(out >= least, out, 0.0)


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """The Jaccard coefficient of two fingerprints; two empty ones are equal.  Null counts as empty.

    Below ``least`` it is 0, and found without a comparison where the sizes already tell.
    """

    @F.arrow_udf(DoubleType())
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(jaccard(a.to_pylist(), b.to_pylist(), least))

    return compare(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))

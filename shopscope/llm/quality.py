"""Score the quality of texts with a Bradley-Terry model learned from preference pairs.

A labelled good text is preferred over a labelled bad one.  The model gives each text a
strength, linear in measures of its surface, and learns the weights by logistic loss on
the differences of pairs.  The texts' strengths are cut at a quantile: the share of bad
texts among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopscope.llm.spans import WHITE_SPACE, blocks, byte_table, find_words, mix
from shopscope.llm.tables import documents, labels

#: Labelled texts that a fit uses at most; chosen by a hash of their id.
LABELLED_TEXTS = 20_000
#: Good texts that each bad one is compared with.
PAIRS_PER_TEXT = 20
#: A score from here on marks a good text.
GOOD = 0.3

_PUNCTUATION = [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]
_CLASSES = np.zeros(256, np.int64)
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[list(WHITE_SPACE)] = 4
_CLASSES[ord("\n")] = 5
_CLASSES[0x80:] = 6
_CLASSES[_PUNCTUATION] = np.arange(7, 7 + len(_PUNCTUATION))
N_CLASSES = 7 + len(_PUNCTUATION)


def measure(texts: list[bytes]) -> np.ndarray:
    """One row of measures per text: shares of kinds of characters, and how words and lines repeat."""
    words = find_words(texts, byte_table(WHITE_SPACE))
    lengths = np.array([len(t) for t in texts])
    rows = np.repeat(np.arange(len(texts)), lengths + 1)
    kinds = np.bincount(rows * N_CLASSES + _CLASSES[np.frombuffer(words.data, np.uint8)], minlength=len(texts) * N_CLASSES).reshape(len(texts), -1)
    kinds[:, 5] -= 1  # the line end that joins the texts
    shares = kinds / np.maximum(lengths, 1)[:, None]
    counts = words.counts()
    some = np.maximum(counts, 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes = words.hashes()
    distinct = np.bincount(owner[np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)[1]], minlength=len(texts))
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    letters = np.bincount(owner, (words.ends - words.starts).astype(float), minlength=len(texts))
    return np.column_stack([
        shares[:, :7],
        np.log1p(100 * shares[:, 2:]),
        np.log1p(lengths),
        np.log1p(letters / some),
        distinct / some,
        np.log(distinct + 1) / np.log(counts + 2),
        np.log1p(100 * again / some),
    ])


@dataclass
class PairwiseModel:
    """Weights of the standardized measures, and the strength at which texts are cut."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.means) / self.scales, -8, 8) @ self.weights

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The chance to be preferred over a text at the cut, shifted so that the cut itself scores ``GOOD``."""
        odds = self.strengths(measures) - self.cut + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_pairs(measures: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 30) -> PairwiseModel:
    """Learn from all pairs of a bad text with some good ones, by Newton steps on the logistic loss."""
    if len(measures) == 0:
        measures, good = np.zeros((1, len(measure([b""])[0]))), np.ones(1, bool)
    means, scales = measures.mean(0), np.maximum(measures.std(0), 1e-9)
    standard = np.clip((measures - means) / scales, -8, 8)
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(measures.shape[1])
    if len(winners) and len(losers):
        chosen = np.random.default_rng(7).integers(0, len(winners), (PAIRS_PER_TEXT, len(losers)))
        for _ in range(steps):
            slope, curve = -penalty * weights, penalty * np.eye(len(weights))
            for some in chosen:
                pairs = standard[winners[some]] - standard[losers]
                lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -500, 500)))
                slope += pairs.T @ lost
                curve += (pairs * (lost * (1 - lost))[:, None]).T @ pairs
            step = np.linalg.solve(curve, slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
    model = PairwiseModel(means, scales, weights, 0.0)
    strengths = np.sort(model.strengths(measures))
    bad = len(losers)
    model.cut = float(strengths[0] - 1 if bad == 0 else strengths[-1] + 1 if bad == len(strengths) else (strengths[bad - 1] + strengths[bad]) / 2)
    return model


def train(docs: DataFrame, marks: DataFrame, limit: int = LABELLED_TEXTS) -> PairwiseModel:
    """Fit to the texts whose ``doc_id`` is in ``marks`` (``doc_id``, ``quality`` 0 or 1), at most ``limit`` of them.

    Rows with a null id or mark are left out.  Without marks of both kinds every text is good
    or every text is bad, as the marks say; without any mark every text is good.
    """
    marks = marks.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().dropDuplicates(["doc_id"])
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    known = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(list(measure(texts))), batch.column(1).slice(first, len(texts))], names=["measures", "quality"])

    rows = known.select("text", "quality").mapInArrow(measured, "measures array<double>, quality int").toArrow()
    values = rows.column("measures").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, measure([b""]).shape[1])
    return fit_pairs(values, rows.column("quality").to_numpy() == 1)


def score(text: Column, model: PairwiseModel) -> Column:
    """The quality of a whole text from 0 to 1; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(measure(rows)) for _, rows in blocks(texts))]))

    return scores(text.cast("string"))


def held_out() -> Column:
    """Whether a document is kept from training: every fifth by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def drop_bad_texts(docs: DataFrame, model: PairwiseModel) -> DataFrame:
    """``docs`` without those that score under ``GOOD``; rows are judged one by one."""
    return docs.where(score(F.col("text"), model) >= GOOD)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    docs = documents(spark, tables).select("doc_id", "text")
    model = train(docs, labels(spark, tables).where(~held_out()))
    scored = docs.select("doc_id", score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

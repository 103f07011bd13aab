"""Token counts of whole texts, with whole-token strings counted directly.

Vocabulary strings that encode alone as one token are proved before the job starts.
Pre-tokens that match one count as one; only the distinct others are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.llm.bpe import encoder, vocabulary
from shopscope.llm.spans import blocks
from shopscope.llm.tables import default_tokenizer, documents


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts are those of the tokenizer file by its default, without added tokens; special
    strings inside a text count as one token.  A null text counts as empty: 0 bytes, 0
    tokens.  Null ids and repeated rows are kept as they are, other columns are ignored,
    and an empty table gives an empty result.  No row leaves its partition.
    """
    words = vocabulary(tokenizer)
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(words)
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                counts = encode.counts([t.decode("utf-8", "replace") for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64()), pa.array(counts > limit)],
                    names=schema.names,
                )

    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, and which are over 512 tokens."""
    return count_tokens(documents(spark, tables), tokenizer or default_tokenizer())

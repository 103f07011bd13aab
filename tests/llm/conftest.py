from __future__ import annotations

import pytest
from pyspark.sql import functions as F

# Made up for the tests: ids repeat and are null, texts are null, empty, long, equal and nearly equal.
WORDS = [f"word{i * i % 97}{chr(97 + i % 26)}" for i in range(300)]
ODD_ROWS = [
    (1, " ".join(WORDS[:120])),
    (2, " ".join(WORDS[:120])),
    (3, "\n".join(WORDS[:120])),
    (4, " ".join([*WORDS[:60], "other", *WORDS[61:120]])),
    (5, None),
    (6, ""),
    (7, "   "),
    (8, "Two words"),
    (9, "é" * 3000 + " " + " ".join(WORDS * 20)),
    (10, "don't  stop<|endoftext|>\t\n 12 "),
    (10, "don't  stop<|endoftext|>\t\n 12 "),
    (None, "Two words"),
    (None, None),
]


@pytest.fixture
def odd_docs(spark):
    """Odd rows with columns whose names the operators use themselves."""
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    return docs.withColumns({name: F.lit("x") for name in ("key", "found", "length", "digest", "print", "score", "check")})


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")

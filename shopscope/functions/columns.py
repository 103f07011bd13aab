"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Calendar month labels as the session exports spell them (June in full, the
# rest in three letters), in calendar order.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "June", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Visitor types in the order the reports list them.
VISITOR_TYPES = ["Returning_Visitor", "New_Visitor", "Other"]

# The three page types with their page-count and duration columns.
PAGE_TYPES = ["Administrative", "Informational", "ProductRelated"]
DURATIONS = ["Administrative_Duration", "Informational_Duration", "ProductRelated_Duration"]

# Numeric session columns profiled by the descriptive reports, in table order.
SESSION_NUMERIC = [
    "Administrative",
    "Administrative_Duration",
    "Informational",
    "Informational_Duration",
    "ProductRelated",
    "ProductRelated_Duration",
    "BounceRates",
    "ExitRates",
    "PageValues",
    "SpecialDay",
    "OperatingSystems",
    "Browser",
    "Region",
    "TrafficType",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates treat it as missing."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every double or float column, keeping names and order."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    x = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def ordinal(c: str | Column, levels: list[str]) -> Column:
    """1-based position of the exact text in ``levels``; NULL when absent."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col_of(c)), F.lit(0)).cast("int")


def month_rank(c: str | Column = "Month") -> Column:
    """Calendar position 1..12 of a month label; other spellings and NULL give NULL."""
    return ordinal(c, MONTH_LABELS)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(col_of(num), col_of(den))


def as_int(c: str | Column) -> Column:
    """Boolean to 1/0, NULL kept."""
    return col_of(c).cast("int")


def flag_above(c: str | Column, threshold: float) -> Column:
    """1 when strictly greater than the threshold, else 0 (NULL gives 0)."""
    return F.when(col_of(c) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


# Characters removed from both ends by Python's ``str.strip()``: whitespace,
# the ASCII separators \x1c-\x1f and Unicode spaces, no-break space included.
_STRIP_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip_text(c: str | Column) -> Column:
    """Python-style strip: outer whitespace, newlines, tabs and no-break spaces removed."""
    return F.regexp_replace(col_of(c), rf"^{_STRIP_CLASS}+|{_STRIP_CLASS}+$", "")


def label_map(c: str | Column, mapping: dict) -> Column:
    """Replace codes by labels; unmapped values give NULL."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), col_of(c))

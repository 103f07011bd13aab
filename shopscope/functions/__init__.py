"""Reusable column expressions."""

from shopscope.functions.columns import (
    DURATIONS,
    MONTH_LABELS,
    PAGE_TYPES,
    SESSION_NUMERIC,
    VISITOR_TYPES,
    as_int,
    flag_above,
    is_missing,
    label_map,
    month_rank,
    nan_to_null,
    nan_to_null_all,
    ordinal,
    safe_div,
    strip_text,
)

__all__ = [
    "DURATIONS",
    "MONTH_LABELS",
    "PAGE_TYPES",
    "SESSION_NUMERIC",
    "VISITOR_TYPES",
    "as_int",
    "flag_above",
    "is_missing",
    "label_map",
    "month_rank",
    "nan_to_null",
    "nan_to_null_all",
    "ordinal",
    "safe_div",
    "strip_text",
]

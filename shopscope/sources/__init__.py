"""Typed sources and sinks: Parquet tables, CSV exports and stored pages."""

from shopscope.sources.tables import SCHEMAS, SchemaMismatch, check_schema, read_table, stream_table

__all__ = ["SCHEMAS", "SchemaMismatch", "check_schema", "read_table", "stream_table"]

"""Table sources and sinks: Parquet tables by name, CSV and JSON files, declared schemas."""

from tablesmith.sources.tables import SCHEMAS, read_table, schema_of

__all__ = ["SCHEMAS", "read_table", "schema_of"]

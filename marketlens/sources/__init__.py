"""Sources and sinks: typed table reads, JDBC reads, SQL and dataset writes."""
from marketlens.sources.sql import run_sql
from marketlens.sources.tables import SCHEMAS, SchemaMismatch, load, read_table, table_path, validate_schema

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "load",
    "read_table",
    "run_sql",
    "table_path",
    "validate_schema",
]

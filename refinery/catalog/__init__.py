"""Catalog side effects: schemas, table loads, descriptions, statistics and SQL steps."""

from refinery.catalog.tables import (
    LoadError,
    analyze_columns,
    column_statistics,
    describe_columns,
    describe_tables,
    load_tables,
    replace_table,
    reset_schema,
    run_sql_steps,
    table_descriptions,
    truncate_reload,
)

__all__ = [
    "LoadError",
    "column_statistics",
    "describe_columns",
    "describe_tables",
    "load_tables",
    "replace_table",
    "reset_schema",
    "table_descriptions",
    "truncate_reload",
]

"""Publishing to the Spark catalog.

Order matters: an overwriting write replaces a table's definition and with it any description,
so tables are loaded first, then described, then analyzed. Descriptions are passed as escaped
SQL string literals, so quotes, apostrophes and backslashes are stored as written.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refinery.session import unique_name

#: Makes tables smaller than Spark's default does.
COMPRESSION = "zstd"


class LoadError(RuntimeError):
    """One or more table writes failed; ``failed`` maps each table to its error."""

    def __init__(self, failed: Mapping[str, BaseException]):
        self.failed = dict(failed)
        super().__init__("failed to write tables: " + ", ".join(sorted(self.failed)))


class SqlStepError(RuntimeError):
    """A SQL step failed; steps after it did not run."""


def quote_name(name: str) -> str:
    """Quote a possibly qualified identifier (``schema.table``) part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def reset_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Drop ``schema`` with all its tables and data, then recreate it empty at ``location``.

    Creating it first makes the drop also clear folders a previous session left at the
    location when this session's catalog no longer knows the schema. Other schemas are
    untouched.
    """
    name = quote_name(schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_literal(location)}")
    spark.sql(f"DROP SCHEMA {name} CASCADE")
    spark.sql(f"CREATE SCHEMA {name} LOCATION {_literal(location)}")


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop ``schema`` with all its tables and data."""
    spark.sql(f"DROP SCHEMA IF EXISTS {quote_name(schema)} CASCADE")


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create ``schema`` at ``location`` unless it exists; its tables are kept."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)} LOCATION {_literal(location)}")


def write_sorted(df: DataFrame, path: str, column: str, files: int = 8) -> None:
    """Write ``df`` as Parquet range-partitioned and sorted on ``column``.

    Every file then holds a contiguous, non-decreasing run of ``column`` and no two files'
    ranges overlap, so Parquet min/max statistics let a lookup of one value skip all files but
    the one holding it.
    """
    df.repartitionByRange(files, column).sortWithinPartitions(column).write.parquet(path)


def replace_table(df: DataFrame, name: str) -> None:
    """Replace table ``name`` (definition and rows) with ``df``."""
    df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION).saveAsTable(name)


def staged_by_key(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path``, split by ``key`` the way shuffles split rows, and read it back.

    Grouping the result by ``key``, or joining it on ``key`` with others staged so, shuffles nothing. ``df`` should
    already be partitioned by ``key``, or every task writes a file for each part. Only a table can tell Spark how its
    files are split, so one exists until the frame is resolved; the files stay.
    """
    spark, name = df.sparkSession, unique_name("staged")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", path).option("compression", COMPRESSION).bucketBy(parts, key).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@dataclass(frozen=True)
class LoadOutcome:
    table_name: str
    written: bool
    error: BaseException | None


def load_tables(
    tables: Mapping[str, DataFrame],
    targets: Mapping[str, str] | None = None,
    max_workers: int = 5,
    raise_on_failure: bool = True,
    writer=replace_table,
) -> list[LoadOutcome]:
    """Write every table at once, one write job each, and collect every outcome.

    ``tables`` maps a name to its frame and ``targets`` the name to its catalog identifier
    (default: the name). The writes are submitted together from a thread pool; Spark runs their
    jobs side by side. A failed write never stops the others. When all have ended and any
    failed, :class:`LoadError` names every failed table.
    """
    targets = dict(targets or {n: n for n in tables})

    def write(item):
        name, df = item
        try:
            writer(df, targets[name])
            return LoadOutcome(name, True, None)
        except Exception as err:  # every failure is collected and reported together
            return LoadOutcome(name, False, err)

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        outcomes = list(pool.map(write, tables.items()))
    failed = {o.table_name: o.error for o in outcomes if not o.written}
    if failed and raise_on_failure:
        raise LoadError(failed)
    return outcomes


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def truncate_reload(
    spark: SparkSession, name: str, df: DataFrame, location: str, schema: T.StructType | None = None
) -> None:
    """Create table ``name`` at ``location`` if it is absent, then replace all its rows with ``df``.

    An existing table keeps its definition and description; rows are matched to its columns by
    name. The table owns an explicit location, so its files stay where they are if the
    catalog forgets it, and a later create adopts them.
    """
    schema = schema or df.schema
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({_ddl(schema)}) USING parquet LOCATION {_literal(location)}")
    columns = [f.name for f in spark.table(name).schema.fields]
    df.select(*[f"`{c}`" for c in columns]).write.insertInto(name, overwrite=True)


def describe_tables(
    spark: SparkSession,
    table_comments: Mapping[str, str],
    column_comments: Mapping[str, Mapping[str, str]],
) -> None:
    """Attach descriptions to tables and their columns (run after the tables are loaded)."""
    for table, text in table_comments.items():
        spark.sql(f"COMMENT ON TABLE {quote_name(table)} IS {_literal(text)}")
    for table, columns in column_comments.items():
        for column, text in columns.items():
            spark.sql(f"ALTER TABLE {quote_name(table)} ALTER COLUMN {quote_name(column)} COMMENT {_literal(text)}")


def replace_view(spark: SparkSession, name: str, table: str) -> None:
    """Point the view ``name`` at ``table``, taking over its descriptions; readers see the old or the new one."""
    columns = ", ".join(
        quote_name(c.name) + (f" COMMENT {_literal(c.description)}" if c.description else "")
        for c in spark.catalog.listColumns(table)
    )
    text = _literal(spark.catalog.getTable(table).description or "")
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} ({columns}) COMMENT {text} AS SELECT * FROM {quote_name(table)}")


def view_text(spark: SparkSession, name: str) -> str:
    """The query behind the view ``name``; empty if there is none."""
    if not spark.catalog.tableExists(name):
        return ""
    info = {row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()}
    return info.get("View Text") or ""


def table_descriptions(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Descriptions read back from the catalog: ``table_name``, ``column_name`` (null for the table), ``comment``."""
    rows = []
    for table in tables:
        short = table.split(".")[-1]
        info = spark.catalog.getTable(table)
        if info.description:
            rows.append((short, None, info.description))
        for column in spark.catalog.listColumns(table):
            if column.description:
                rows.append((short, column.name, column.description))
    schema = "table_name string, column_name string, comment string"
    return spark.createDataFrame(rows, schema)


def describe_columns(spark: SparkSession, table: str) -> dict[str, str]:
    """Column descriptions of ``table`` as a dict (columns without one are left out)."""
    return {c.name: c.description for c in spark.catalog.listColumns(table) if c.description}


def run_together(tasks: Sequence, max_workers: int = 8) -> list:
    """Run independent Spark actions side by side (one driver thread each) and return their results.

    Spark schedules the jobs together; the first error is raised after all have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]


#: Settings while statistics are computed: the error of distinct counts, and no generated code for a
#: stage, as compiling it for the many sketches of a wide table takes longer than it saves.
ANALYZE_SETTINGS = {"spark.sql.statistics.ndv.maxError": "0.03", "spark.sql.codegen.wholeStage": "false"}


def analyze_columns(
    spark: SparkSession, tables: Sequence[str], max_workers: int = 6, histogram_bins: int | None = None
) -> None:
    """Compute and store table and column statistics for each table, all tables at once.

    Distinct counts are estimates with a standard error below three percent. A smaller error would
    make every column's sketch many times as large, and wide tables slow to analyze.

    With ``histogram_bins`` each numeric or date column's values are also split into that many bins of
    equal size, at the cost of a second pass. With ``spark.sql.cbo.enabled`` the optimizer then knows how
    many rows a filter on uneven values leaves, and orders joins by it.
    """
    settings = dict(ANALYZE_SETTINGS)
    if histogram_bins:
        settings |= {
            "spark.sql.statistics.histogram.enabled": "true",
            "spark.sql.statistics.histogram.numBins": str(histogram_bins),
        }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        run_together(
            [lambda t=t: spark.sql(f"ANALYZE TABLE {quote_name(t)} COMPUTE STATISTICS FOR ALL COLUMNS") for t in tables],
            max_workers,
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


_ROWS = re.compile(r"(\d+) rows")


def column_statistics(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Statistics read back from the catalog, one row per table column.

    Columns: ``table_name``, ``column_name``, ``row_count``, ``null_count``, ``min_value``,
    ``max_value`` (text, for numeric and date columns only) and ``distinct_count``.
    """
    rows = []
    for table in tables:
        short = table.split(".")[-1]
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").collect()}
        found = _ROWS.search(info.get("Statistics") or "")
        row_count = int(found.group(1)) if found else None
        for field in spark.table(table).schema.fields:
            stats = {
                r[0]: r[1]
                for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)} {quote_name(field.name)}").collect()
            }
            ordered = isinstance(field.dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType))

            def value(key):
                v = stats.get(key)
                return None if v in (None, "NULL") else v

            rows.append(
                (
                    short,
                    field.name,
                    row_count,
                    int(value("num_nulls")) if value("num_nulls") is not None else None,
                    value("min") if ordered else None,
                    value("max") if ordered else None,
                    int(value("distinct_count")) if value("distinct_count") is not None else None,
                )
            )
    schema = (
        "table_name string, column_name string, row_count bigint, null_count bigint, "
        "min_value string, max_value string, distinct_count bigint"
    )
    return spark.createDataFrame(rows, schema)


_BIN = re.compile(r"lower_bound: (\S+), upper_bound: (\S+),")


def column_histograms(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Histograms read back from the catalog: ``table_name``, ``column_name``, ``bin`` (from 1), ``low`` and ``high``.

    Bounds are numbers, dates as days since 1970-01-01. Columns without a histogram have no rows.
    """

    def bins(table: str, column: str) -> list[tuple]:
        stats = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)} {quote_name(column)}").collect()
        found = {int(row[0][4:]): _BIN.match(row[1]) for row in stats if row[0].startswith("bin_")}
        return [(table.split(".")[-1], column, at + 1, *map(float, bounds.groups())) for at, bounds in found.items()]

    rows = [row for table in tables for column in spark.table(table).columns for row in bins(table, column)]
    return spark.createDataFrame(rows, "table_name string, column_name string, bin int, low double, high double")


def run_sql_steps(spark: SparkSession, statements: Sequence[str]) -> DataFrame | None:
    """Run SQL statements in order, stopping at the first error; returns the last result.

    Each item is one statement (or one ``BEGIN ... END`` block), as Spark parses them.
    """
    result = None
    for i, statement in enumerate(statements):
        try:
            result = spark.sql(statement)
        except Exception as err:
            raise SqlStepError(f"SQL step {i + 1} of {len(statements)} failed: {statement.strip()[:200]}") from err
    return result

"""The full refresh: raw extracts in, seven published tables plus the day calendar out.

Steps, in order:

1. Clean the three extracts and stage the cleaned tables as Parquet in the session's shared
   folder. This reads every input, so a missing or unreadable one fails the job here, before
   anything published is touched; it also cuts lineage, so a lost executor later re-reads the
   staged files instead of re-cleaning, and the seven writes share one clean. The two histogram
   pivots (one row per title) are staged too, so the wide tables reuse them. Deduplicated tables are
   staged split by title, so neither the pivots nor the wide tables' joins shuffle any row. The
   staged files are removed once everything is published.
2. Resolve every table plan (a misspelt column fails here too).
3. Reset the target schema: drop it with its tables and data, recreate it empty.
4. Reload the calendar into its own, kept schema (created if absent, rows replaced, date order).
5. Write the seven tables together, collecting every outcome; fail naming each failed table.
6. Describe the tables and columns, then compute column statistics for six tables.

A rerun, or a restart after a failure at any point, repeats all steps and ends in the same
state: the reset removes partial output of the earlier attempt, and every write replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.catalog.tables import (
    analyze_columns,
    describe_tables,
    ensure_schema,
    load_tables,
    reset_schema,
    run_together,
    staged_by_key,
    truncate_reload,
)
from refinery.operators.calendar import DEFAULT_END, DEFAULT_START, DIM_DAY_SCHEMA, dim_day
from refinery.plans.catalogue import (
    ANALYZED_TABLES,
    CALENDAR_TABLE,
    COLUMN_DESCRIPTIONS,
    KINDS,
    TABLE_DESCRIPTIONS,
    Catalogue,
    assemble_tables,
    clean_scores,
    clean_stats,
    clean_titles,
    load_catalogue,
)
from refinery.plans.delivered_csv import csv_extracts
from refinery.session import fresh_dir, remove_folder


def schema_location(root: str, schema: str) -> str:
    return f"{root.rstrip('/')}/{schema}.db"


def publish_calendar(
    spark: SparkSession, root: str, calendar_schema: str, start=DEFAULT_START, end=DEFAULT_END
) -> str:
    """Reload the day calendar into ``calendar_schema.dim_day`` in date order; returns its name.

    The range-partitioned sort gives files with increasing, non-overlapping date ranges, so a
    lookup of one date can skip all files but one using Parquet min/max statistics.
    """
    ensure_schema(spark, calendar_schema, schema_location(root, calendar_schema))
    name = f"{calendar_schema}.{CALENDAR_TABLE}"
    location = f"{schema_location(root, calendar_schema)}/{CALENDAR_TABLE}"
    truncate_reload(spark, name, dim_day(spark, start, end).orderBy("_date"), location, DIM_DAY_SCHEMA)
    return name


def full_refresh(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    root: str,
    schema: str,
    calendar_schema: str,
    catalogue: Catalogue | None = None,
    dedupe: bool = True,
    calendar_range: tuple[dt.date, dt.date] = (DEFAULT_START, DEFAULT_END),
    max_workers: int = 5,
    histogram_bins: int | None = None,
) -> DataFrame:
    """Run the refresh and return one row per written table: ``table_name``, ``row_count`` read back.

    ``extracts`` holds ``anime_titles``, ``title_stats`` and ``title_scores``. With
    ``dedupe=False`` every delivered row is kept, so repeats are stored, averaged by the pivots
    and multiplied by the joins. With ``histogram_bins`` the statistics tell how each column's values
    are spread.
    """
    cat = catalogue or load_catalogue()
    staging = fresh_dir(spark, "refresh")

    def stage(name: str, df: DataFrame) -> DataFrame:
        if dedupe:
            return staged_by_key(df, f"{staging}/{name}", "anime_id")
        # One title may have most of the rows, so they aren't split by title.
        df.write.parquet(f"{staging}/{name}")
        return spark.read.schema(df.schema).parquet(f"{staging}/{name}")

    def cells() -> DataFrame:
        cleaned = clean_scores(extracts["title_scores"], cat, dedupe)
        return cleaned.repartition("anime_id") if dedupe else cleaned

    titles, stats, scores = run_together([
        lambda: stage("titles", clean_titles(extracts["anime_titles"], cat, dedupe)),
        lambda: stage("stats", clean_stats(extracts["title_stats"], cat, dedupe)),
        lambda: stage("scores", cells()),
    ])
    histograms = iter(("votes", "shares"))
    tables = assemble_tables(titles, stats, scores, cat, keep=lambda df: stage(next(histograms), df))
    resolve_plans(tables)

    reset_schema(spark, schema, schema_location(root, schema))
    calendar = publish_calendar(spark, root, calendar_schema, *calendar_range)
    targets = {name: f"{schema}.{name}" for name in tables}
    load_tables(tables, targets, max_workers=max_workers)

    published = {known: targets[name] for known, name in cat.table_names().items()} | {CALENDAR_TABLE: calendar}
    describe_tables(
        spark,
        {published[t]: text for t, text in TABLE_DESCRIPTIONS.items()},
        {
            published[t]: {c: text for c, text in columns.items() if c in spark.table(published[t]).columns}
            for t, columns in COLUMN_DESCRIPTIONS.items()
        },
    )
    analyze_columns(spark, [published[t] for t in ANALYZED_TABLES], histogram_bins=histogram_bins)
    remove_folder(spark, staging)
    return table_counts(spark, {**targets, CALENDAR_TABLE: calendar})


def refresh_from_spec(spark: SparkSession, spec: str, root: str, calendar_schema: str = "public") -> DataFrame:
    """Run the refresh that a spec describes: its CSV sources, schema, tables, columns and dates.

    ``spec`` is YAML text or the path of a YAML file. An unknown key or a missing source fails before
    anything is written. Returns what :func:`full_refresh` returns.
    """
    cat = load_catalogue(spec)
    missing = [kind for kind in KINDS if kind not in cat.sources]
    if missing:
        raise ValueError(f"the spec names no source for {', '.join(missing)}")
    return full_refresh(spark, csv_extracts(spark, cat.sources), root, cat.schema, calendar_schema, cat)


def resolve_plans(tables: Mapping[str, DataFrame]) -> None:
    """Analyze every plan now, so a wrong column or type fails before anything is written."""
    for name, df in tables.items():
        if not df.schema.fields:
            raise ValueError(f"table {name} has no columns")


def table_counts(spark: SparkSession, targets: Mapping[str, str]) -> DataFrame:
    """Row counts read back from each published table: ``table_name``, ``row_count``."""
    parts = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, full in targets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_tables(schema: str, calendar_schema: str, cat: Catalogue | None = None) -> dict[str, str]:
    """Catalog names of the eight tables a refresh publishes, keyed by table name."""
    cat = cat or load_catalogue()
    out = {name: f"{schema}.{name}" for name in cat.table_names().values()}
    out[CALENDAR_TABLE] = f"{calendar_schema}.{CALENDAR_TABLE}"
    return out


def table_fingerprint(df: DataFrame) -> DataFrame:
    """An order-insensitive multiset fingerprint: row count and two sums of row hashes.

    Two tables with equal fingerprints hold the same rows with the same multiplicities (up to
    hash collisions). Computed in one aggregate, with no sort or shuffle of the rows.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h64"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h32"),
    )

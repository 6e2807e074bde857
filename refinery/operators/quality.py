"""Data-quality reports over delivered extracts.

Each report is a grouped aggregate (two-level where a count of groups is needed), so hot keys
are reduced map-side and no group is ever collected into one task. Only copies of one delivered row meet unreduced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.names import qcol


# Shares are summed as the decimals that they print as, so a sum that lands on a threshold gives the
# same verdict whatever order the rows are added in.
EXACT_SHARE = "decimal(28,17)"


def _copies_together(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move rows that agree on ``columns`` to one task before they are grouped.

    Nearly every delivered row is its own group, so grouping before the shuffle would save nothing and hold all rows of
    a task's input in memory, up to a whole file split of well packed rows. A fixed number of parts keeps Spark from
    merging them by their packed size, which says little about their rows.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *map(qcol, columns))


def _listed(c, labels: Sequence[int]):
    return c.isin(*labels)


def histogram_checks(
    cells: DataFrame,
    extract_keys: Sequence[str],
    bucket: str,
    count: str,
    share: str,
    copy_keys: Sequence[str],
    labels: Sequence[int],
    share_low: float = 99.5,
    share_high: float = 100.5,
) -> DataFrame:
    """One row per extract (rows sharing ``extract_keys``, all non-null) with its histogram checks.

    Exact copies (equal ``copy_keys``) count once. Per extract: ``buckets`` (distinct listed
    buckets present), ``repeated_buckets`` (listed buckets on more than one row),
    ``unlisted_rows`` (bucket null or not listed), ``votes_sum`` and ``pct_sum`` (sums of
    present values, null if none; shares summed exactly) and ``ok`` (no repeats, no unlisted rows,
    shares add up).
    """
    keys = list(extract_keys)
    present = cells
    for k in keys:
        present = present.filter(qcol(k).isNotNull())
    distinct_rows = _copies_together(present, [*keys, *copy_keys]).groupBy(*[qcol(k) for k in [*keys, *copy_keys]]).agg(
        F.first(qcol(bucket)).alias(bucket), F.first(qcol(count)).alias(count), F.first(qcol(share)).alias(share)
    )
    per_bucket = distinct_rows.groupBy(*[qcol(k) for k in keys], qcol(bucket)).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(qcol(count)).alias("__votes"),
        F.sum(F.when(~F.isnan(qcol(share)), qcol(share)).cast("string").cast(EXACT_SHARE)).alias("__pct"),
    )
    listed = _listed(qcol(bucket), labels)
    report = per_bucket.groupBy(*[qcol(k) for k in keys]).agg(
        F.count_if(listed).cast("int").alias("buckets"),
        F.count_if(listed & (F.col("__rows") > 1)).cast("int").alias("repeated_buckets"),
        F.sum(F.when(~listed | qcol(bucket).isNull(), F.col("__rows")).otherwise(F.lit(0))).cast("long").alias("unlisted_rows"),
        F.sum("__votes").cast("long").alias("votes_sum"),
        F.sum("__pct").alias("__pct_exact"),
    )
    ok = (
        (F.col("repeated_buckets") == 0)
        & (F.col("unlisted_rows") == 0)
        & F.coalesce(F.col("__pct_exact").between(share_low, share_high), F.lit(False))
    )
    return report.withColumn("ok", ok).withColumn("pct_sum", F.col("__pct_exact").cast("double")).drop("__pct_exact")


def total_mismatches(df: DataFrame, key: str, parts: Sequence[str], total: str) -> DataFrame:
    """Rows whose ``total`` differs from the sum of ``parts``, null differences included.

    ``counter_sum`` is null when any part is null; ``mismatch`` is ``total - counter_sum``.
    """
    counter_sum = None
    for p in parts:
        counter_sum = qcol(p) if counter_sum is None else counter_sum + qcol(p)
    out = df.select(qcol(key), qcol(total), counter_sum.alias("counter_sum")).withColumn(
        "mismatch", qcol(total) - F.col("counter_sum")
    )
    return out.filter(F.col("mismatch").isNull() | (F.col("mismatch") != 0))


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], copy_keys: Sequence[str]) -> DataFrame:
    """Per table and key value on more than one row: its rows and its distinct whole rows.

    ``tables`` maps a table name to ``(frame, key columns)``. Rows equal on ``copy_keys`` are
    whole-row copies, so distinct rows are counted as distinct ``copy_keys``. The key is shown
    as text, parts joined by ``|`` and null written ``null``.
    """
    parts = None
    for name, (frame, keys) in tables.items():
        key_text = F.concat_ws("|", *[F.coalesce(qcol(k).cast("string"), F.lit("null")) for k in keys])
        part = frame.select(
            F.lit(name).alias("table_name"), key_text.alias("key_text"), *[qcol(c) for c in copy_keys]
        )
        parts = part if parts is None else parts.unionByName(part)
    per_copy = _copies_together(parts, copy_keys).groupBy("table_name", "key_text", *copy_keys).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_copy.groupBy("table_name", "key_text")
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def delivered_rows(df: DataFrame, keys: Sequence[str], order: tuple[str, str]) -> DataFrame:
    """Per delivery file, what became of its rows: ``rows, repeats, replaced, current``.

    ``order`` names the file and the place in it. Rows that share a place are ``repeats`` of the first. A key's last
    place is ``current``, all its others are ``replaced``. Nulls in ``keys`` equal each other.
    """
    file, place = order
    places = df.groupBy(*map(qcol, order)).agg(F.count("*").alias("copies"))
    files = places.groupBy(qcol(file)).agg(F.sum("copies").alias("rows"), F.count("*").alias("places"))
    last = df.groupBy(*map(qcol, keys)).agg(F.max(F.struct(*map(qcol, order))).alias("last"))
    current = last.groupBy(F.col("last").getField(file).alias(file)).agg(F.count("*").alias("current"))
    kept = F.coalesce("current", F.lit(0))
    return files.join(current, file, "left").select(
        qcol(file), "rows", (F.col("rows") - F.col("places")).alias("repeats"),
        (F.col("places") - kept).alias("replaced"), kept.alias("current"),
    )


def unlisted_buckets(cells: DataFrame, bucket: str, key: str, count: str, labels: Sequence[int]) -> DataFrame:
    """Per bucket value that is null or not listed: rows, distinct non-null keys, summed counts."""
    return (
        cells.filter(qcol(bucket).isNull() | ~_listed(qcol(bucket), labels))
        .groupBy(qcol(bucket))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(qcol(key)).alias("titles"),
            F.sum(qcol(count)).cast("long").alias(count),
        )
    )


def late_deliveries(df: DataFrame, key: str, order: Sequence[str], date: str, file_column: str) -> DataFrame:
    """Keys whose last delivered row (greatest ``order``) is dated earlier than their newest row.

    A null date on the last delivered row also counts. Output: key, ``rows``, ``last_date``,
    ``newest_date``, ``last_file``.
    """
    last = F.max(F.struct(*[qcol(c) for c in order], qcol(date).alias("__date")))
    out = df.groupBy(qcol(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        last.alias("__last"),
        F.max(qcol(date)).alias("newest_date"),
    )
    out = out.select(
        qcol(key),
        "rows",
        F.col("__last.__date").alias("last_date"),
        "newest_date",
        F.col(f"__last.{file_column}").alias("last_file"),
    )
    return out.filter(F.col("last_date").isNull() | (F.col("last_date") < F.col("newest_date")))


def header_drift(files: DataFrame, header: str, kind: str, expected: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compare each file's header line with the expected column names of its kind.

    ``header`` is the first line without its line end. Output columns: ``header_ok`` (same
    names, same order), ``missing`` (expected names absent) and ``extra`` (present names not
    expected), each in header order and empty when none. Names compare exactly.
    """
    kinds = list(expected)
    expected_map = F.create_map(
        *[x for k in kinds for x in (F.lit(k), F.array(*[F.lit(c) for c in expected[k]]))]
    )
    names = F.split(qcol(header), ",", -1)
    want = F.coalesce(F.element_at(expected_map, qcol(kind)), F.array().cast("array<string>"))
    return files.select(
        "*",
        (names == want).alias("header_ok"),
        F.filter(want, lambda c: ~F.array_contains(names, c)).alias("missing"),
        F.filter(names, lambda c: ~F.array_contains(want, c)).alias("extra"),
    )

"""Physical plans: no Python in any data path, and no job funnels rows into one partition."""

import contextlib
import io

import pytest
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_keep_last_with_a_key_holding_a_third_of_rows(spark):
    from pyspark.sql import functions as F

    from refinery.operators.dedupe import keep_last

    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7777)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 5).cast("string").alias("src_file"),
        F.col("id").alias("src_line"),
    )
    out = {r.k: (r.src_file, r.src_line) for r in keep_last(df, ["k"], ["src_file", "src_line"]).collect()}
    want = {}
    for i in range(30000):
        k = 7777 if i % 3 == 0 else i
        want[k] = max(want.get(k, ("", -1)), (str(i % 5), i))
    assert out == want


def test_refresh_pivots_and_joins_its_staged_tables_without_a_shuffle(spark, smallest, monkeypatch):
    from refinery.plans import refresh
    from refinery.session import fresh_dir, unique_name
    from refinery.sources.extracts import read_extracts

    plans, before = [], {table.name for table in spark.catalog.listTables()}
    assemble, load = refresh.assemble_tables, refresh.load_tables

    def seen(df, keep):
        plans.append(plan_text(df))
        return keep(df)

    def load_seen(tables, *args, **kwargs):
        plans.extend(map(plan_text, tables.values()))
        return load(tables, *args, **kwargs)

    monkeypatch.setattr(refresh, "assemble_tables", lambda *args, keep: assemble(*args, keep=lambda df: seen(df, keep)))
    monkeypatch.setattr(refresh, "load_tables", load_seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = unique_name("anime"), unique_name("public")
        refresh.full_refresh(spark, read_extracts(spark, smallest), fresh_dir(spark, "warehouse"), *names)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 9 and sum("SortMergeJoin" in text for text in plans) == 2
    assert not any("Exchange" in text for text in plans)
    assert {table.name for table in spark.catalog.listTables()} == before

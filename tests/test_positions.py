from pyspark.sql import functions as F

from refinery.operators.positions import with_positions


def test_positions_are_dense_and_in_order(spark):
    # Made up for the test: gaps, repeats, nulls and one date that most rows share.
    days = [None, "2020-02-29", "1999-12-31", None, "2031-01-01"] + ["2020-01-05"] * 400
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, day string")
    numbered = with_positions(rows.repartition(7), ["day"], "key", first=2).collect()
    ordered = [r.day or "" for r in sorted(numbered, key=lambda r: r.key)]
    assert sorted(r.key for r in numbered) == list(range(2, 2 + len(days)))
    assert ordered == sorted(ordered)
    assert sorted(r.id for r in numbered) == list(range(len(days)))


def test_copies_of_one_row_are_spread_and_numbered(spark):
    rows = spark.range(3000).select(F.lit("same").alias("text"))
    keys = [r.key for r in with_positions(rows.repartition(6), ["text"], "key").collect()]
    assert sorted(keys) == list(range(1, 3001))


def test_positions_of_an_empty_table_and_of_columns_in_any_order(spark):
    empty = spark.createDataFrame([], "a long, b string")
    assert with_positions(empty, ["a"], "key").collect() == []
    rows = spark.createDataFrame([(1, "x"), (3, "y"), (2, None)], "`a.b` long, __part string")
    numbered = with_positions(rows, [-F.col("`a.b`")], "key")
    assert [tuple(r) for r in numbered.orderBy("key").collect()] == [(3, "y", 1), (2, None, 2), (1, "x", 3)]


def test_no_window_spans_the_table(spark):
    plan = with_positions(spark.range(1000), ["id"], "key")._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window")
    assert "Aggregate [part" in plan[window:]

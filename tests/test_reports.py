"""Reports and histories over rows whose results are written out by hand. All rows are made up."""

import datetime as dt

import pytest

from refinery.catalog.tables import SqlStepError, run_sql_steps
from refinery.operators.history import changed_rows, latest_before, versions
from refinery.operators.quality import (
    duplicate_keys,
    header_drift,
    histogram_checks,
    late_deliveries,
    total_mismatches,
    unlisted_buckets,
)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def day(n):
    return dt.date(2022, 6, n)


def test_versions_join_equal_neighbours_and_keep_returns(spark):
    states = [(1, day(1), "a"), (1, day(2), "a"), (1, day(4), None), (1, day(5), None), (1, day(9), "a"), (2, day(3), None)]
    result = versions(spark.createDataFrame(states, "id long, day date, v string"), "id", "day")
    assert found(result.select("id", "v", "valid_from", "valid_to")) == sorted(
        [(1, "a", day(1), day(4)), (1, None, day(4), day(9)), (1, "a", day(9), None), (2, None, day(3), None)], key=repr
    )


def test_latest_state_before_an_event(spark):
    events = spark.createDataFrame([(1, 5, "x"), (1, 1, "y"), (2, 9, "z")], "k long, at long, event string")
    states = spark.createDataFrame([(1, 5, None), (1, 4, "old"), (1, 6, "new"), (3, 1, "other")], "k long, since long, s string")
    assert found(latest_before(events, "at", states, "since", "k")) == [
        (1, 1, "y", None, None), (1, 5, "x", 5, None), (2, 9, "z", None, None)
    ]


def test_changed_rows(spark):
    schema = "k long, a string, b long"
    before = spark.createDataFrame([(1, "same", None), (2, "x", 1), (3, "gone", 1)], schema)
    after = spark.createDataFrame([(1, "same", None), (2, None, 1), (4, "new", 2)], schema)
    assert found(changed_rows(before, after, "k")) == [
        (2, "changed", ["a"], None, 1), (3, "removed", [], None, None), (4, "added", [], "new", 2)
    ]


def test_totals_duplicates_and_unlisted_buckets(spark):
    totals = spark.createDataFrame([(1, 1, 2, 3), (2, 1, 2, 4), (3, None, 2, 2), (4, 1, 1, None)], "id long, a long, b long, total long")
    assert found(total_mismatches(totals, "id", ["a", "b"], "total")) == [(2, 4, 3, 1), (3, 2, None, None), (4, None, 2, None)]
    cells = [(1, None, "f", 1, 5), (1, None, "f", 1, 5), (1, None, "g", 1, 7), (2, 11, "f", 2, None), (None, 11, "f", 3, 4), (2, 3, "f", 4, 1)]
    cells = spark.createDataFrame(cells, "id long, score long, file string, line long, votes long")
    assert found(duplicate_keys({"t": (cells, ["id", "score"])}, ["file", "line"])) == [("t", "1|null", 3, 2)]
    assert found(unlisted_buckets(cells, "score", "id", "votes", range(1, 11))) == [(11, 2, 1, 4), (None, 3, 1, 17)]


def test_late_deliveries_and_headers(spark):
    rows = [(1, "a", 1, day(5)), (1, "b", 1, day(4)), (2, "a", 2, day(1)), (2, "b", 2, day(2)), (3, "a", 3, day(1)), (3, "b", 3, None)]
    rows = spark.createDataFrame(rows, "id long, file string, line long, day date")
    assert found(late_deliveries(rows, "id", ["file", "line"], "day", "file")) == [
        (1, 2, day(4), day(5), "b"), (3, 2, None, day(1), "b")
    ]
    headers = spark.createDataFrame([("a,b", "t"), ("b,a", "t"), ("a,B", "t"), ("a", "other")], "header string, kind string")
    assert [tuple(r)[2:] for r in header_drift(headers, "header", "kind", {"t": ["a", "b"]}).collect()] == [
        (True, [], []), (False, [], []), (False, ["b"], ["B"]), (False, [], ["a"])
    ]


def test_shares_add_up_as_they_print(spark):
    cells = [(1, s, s, 1, share) for s, share in ((1, 99.499999), (2, 0.000001))] + [(2, s, s, 1, 49.7499999) for s in (1, 2)]
    cells = spark.createDataFrame(cells, "id long, line long, score long, votes long, share double")
    checks = histogram_checks(cells, ["id"], "score", "votes", "share", ["line"], range(1, 11))
    assert found(checks.select("id", "pct_sum", "ok")) == [(1, 99.5, True), (2, 99.4999998, False)]


def test_sql_steps_stop_at_the_first_error(spark):
    spark.sql("DROP VIEW IF EXISTS never_made")
    steps = ["CREATE OR REPLACE TEMP VIEW made AS SELECT 1 AS a", "SELECT b FROM made", "CREATE TEMP VIEW never_made AS SELECT 2 AS a"]
    with pytest.raises(SqlStepError, match="step 2 of 3"):
        run_sql_steps(spark, steps)
    assert spark.catalog.tableExists("made") and not spark.catalog.tableExists("never_made")


def test_copies_meet_in_one_shuffle_before_they_are_grouped(spark):
    cells = spark.createDataFrame([(1, 5, "a", 1)] * 2 + [(1, 5, "a", 2)], "id long, score long, file string, line long")
    report = duplicate_keys({"t": (cells, ["id", "score"])}, ["file", "line"])
    plan = report._jdf.queryExecution().sparkPlan().toString()
    deepest = [line for line in plan.splitlines() if "Aggregate" in line or "REPARTITION" in line][-1]
    assert "REPARTITION_BY_NUM" in deepest
    assert [tuple(row) for row in report.collect()] == [("t", "1|5", 3, 2)]

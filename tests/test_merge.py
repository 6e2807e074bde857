"""Bucketed tables: merges equal one keep-last over everything, and touch no more than they must."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from refinery.operators import merge
from refinery.operators.dedupe import keep_last
from refinery.operators.merge import BucketedTable, apply_deliveries
from refinery.session import fresh_dir

ORDER = ("src_file", "src_line")
SCHEMA = "k long, src_file string, src_line long, v string"


def contents(df: DataFrame):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, v) for v in r])


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    return BucketedTable(spark, fresh_dir(spark, "table"), schema, "k", buckets=8)


def files(table):
    return {path: path.stat().st_mtime_ns for path in Path(table.path.removeprefix("file:")).rglob("*.parquet")}


def delivery(spark, name, keys):
    return spark.createDataFrame([(k, name, line, f"{name}-{k}") for line, k in enumerate(keys)], SCHEMA)


def test_applying_deliveries_equals_one_keep_last(spark):
    rng = random.Random(3)
    data = [(rng.choice([1, 2, 3, None]), f"f{f}", line, str(rng.random())) for f in range(4) for line in range(30)]
    df = spark.createDataFrame(data, SCHEMA)
    merged = apply_deliveries(df, ORDER, lambda batch: keep_last(batch, ["k"], ORDER), ["k"], fresh_dir(spark, "merge"))
    assert contents(merged) == contents(keep_last(df, ["k"], ORDER).drop(*ORDER))


def test_a_merge_leaves_other_buckets_alone_and_can_be_repeated(spark, table):
    table.merge(delivery(spark, "a", [None, *range(50)]), ["k"], ORDER)
    before = files(table)
    late, new = delivery(spark, "0", [7]), delivery(spark, "b", [7, 7])
    table.merge(new, ["k"], ORDER)
    changed = {path.parent for path in before.keys() ^ files(table).keys()}
    assert len(changed) == 1
    once = contents(table.read())
    for repeated in (new, late):
        table.merge(repeated, ["k"], ORDER)
        assert contents(table.read()) == once
    assert (7, "b", 1, "b-7") in once and len(once) == 51


def test_replaced_keys_can_lose_all_rows_of_a_bucket(spark, table):
    table.merge(delivery(spark, "a", range(20)), ["k"], ORDER)
    touched = spark.range(19).withColumnRenamed("id", "k")
    table.replace(touched, delivery(spark, "b", [3]))
    assert [row[0] for row in contents(table.read())] == [3, 19]
    assert contents(table.read(only=touched)) == [(3, "b", 0, "b-3")]


def test_a_bucket_lost_in_a_broken_swap_comes_back(spark, table, monkeypatch):
    table.merge(delivery(spark, "a", range(50)), ["k"], ORDER)

    def broken(self, buckets):
        """What a run leaves that dies between removing a bucket's old folder and moving the new one in."""
        lost = Path(self.path.removeprefix("file:")) / f"{merge.BUCKET}={buckets[0]}"
        lost.rename(fresh_dir(spark, "lost").removeprefix("file:").rstrip("/") + lost.name)
        raise ConnectionError

    again = delivery(spark, "b", [1, 2, 3])
    (Path(fresh_dir(spark, "lost").removeprefix("file:")).parent).mkdir(parents=True, exist_ok=True)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BucketedTable, "_swap_in", broken)
        table.merge(again, ["k"], ORDER)
    assert len(contents(table.read())) < 50
    table.merge(again, ["k"], ORDER)
    found = contents(table.read())
    assert [row[0] for row in found] == list(range(50)) and [row[1] for row in found[:5]] == ["a", "b", "b", "b", "a"]


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, table, monkeypatch):
    table.merge(delivery(spark, "a", range(50)), ["k"], ORDER)
    before = contents(table.read())

    def failing(self, path, *args, **kwargs):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", failing)
        table.merge(delivery(spark, "b", [1]), ["k"], ORDER)
    assert contents(table.read()) == before


def test_many_waiting_deliveries_rewrite_the_table_few_times(spark, monkeypatch):
    names = [f"f{n:02}" for n in range(10)]
    df = spark.createDataFrame([(k, name, k, name) for name in names for k in (1, int(name[1:]))], SCHEMA)
    merges, merged_once = [], BucketedTable.merge
    monkeypatch.setattr(BucketedTable, "merge", lambda self, *args: merges.append(1) or merged_once(self, *args))
    merged = apply_deliveries(df, ORDER, lambda batch: batch, ["k"], fresh_dir(spark, "merge"))
    assert contents(merged) == contents(keep_last(df, ["k"], ORDER).drop(*ORDER))
    assert len(merges) == 3
    runs = list(merge.runs(range(1000)))
    assert [n for run in runs for n in run] == list(range(1000)) and len(runs) == 6

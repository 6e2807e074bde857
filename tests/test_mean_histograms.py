"""Mean histograms after deliveries come and go, against the pivot over what is left. All rows are made up."""

import random

import pytest

from pyspark.sql import functions as F

from refinery.operators.mean_histograms import MeanHistograms
from refinery.operators.merge import BucketedTable
from refinery.operators.reshape import pivot_mean
from refinery.session import fresh_dir

LABELS = (1, 2, 3)


def test_withdrawn_deliveries_leave_no_trace(spark):
    draw = random.Random(5)
    values = [0.1, 0.2, 33.33, 1e-9, 0.0, None, float("nan")]
    rows = {
        name: [(draw.choice([1, 2, 3, None]), draw.choice([1, 2, 3, 11, None]), draw.choice(values)) for _ in range(40)]
        for name in "abc"
    }
    rows["b"] += [(9, 1, 5.0), (8, 11, 5.0)]
    frames = {name: spark.createDataFrame(part, "k long, score long, share double") for name, part in rows.items()}
    table = MeanHistograms(spark, fresh_dir(spark, "means"), "k", "score", "share", LABELS)

    def check(*names):
        found = {row[0]: tuple(row)[2:] for row in table.read().collect()}
        left = spark.createDataFrame(sum((rows[name] for name in names), []), "k long, score long, share double")
        want = {row[0]: tuple(row)[1:] for row in pivot_mean(left, "k", "score", "share", LABELS).collect()}
        assert found.keys() == want.keys()
        assert all(found[k] == pytest.approx(want[k], abs=1e-12) for k in want)
        return found

    table.deliver(frames["a"], "a")
    alone = check("a")
    table.deliver(frames["b"], "b")
    table.deliver(frames["b"], "b")
    check("a", "b")
    table.deliver(frames["c"], "c")
    table.withdraw(frames["b"], "b")
    table.withdraw(frames["b"], "b")
    check("a", "c")
    table.withdraw(frames["c"], "c")
    assert check("a") == alone


def test_any_number_of_deliveries_are_withdrawn_alone_in_few_rewrites(spark, monkeypatch):
    draw = random.Random(6)
    names = [f"f{n}" for n in range(12)]
    rows = [(name, draw.randrange(6), draw.choice([1, 2, 3, 11]), draw.choice([0.1, 33.33, 1e-9])) for name in names * 4]
    frame = spark.createDataFrame([*rows, ("f3", 9, 1, 5.0)], "file string, k long, score long, share double")
    rewrites, replaced = [], BucketedTable.replace
    monkeypatch.setattr(BucketedTable, "replace", lambda self, *args: rewrites.append(1) or replaced(self, *args))
    table = MeanHistograms(spark, fresh_dir(spark, "means"), "k", "score", "share", LABELS)
    shares = table.shares_of(frame, F.col("file"))
    table.deliver_all(shares)
    table.deliver_all(shares)
    before = sorted(table.read().collect())
    withdrawn = table.withdraw_each(shares)
    found = {(row.delivery, row.k): row for row in table.means(withdrawn).collect()}
    assert found.keys() == {(row.file, row.k) for row in frame.collect()}
    assert tuple(found["f3", 9])[2:] == (0, None, None, None)
    for name in names:
        left = frame.where(F.col("file") != name)
        want = {row[0]: tuple(row)[1:] for row in pivot_mean(left, "k", "score", "share", LABELS).collect()}
        for (file, k), row in found.items():
            if file == name:
                assert tuple(row)[3:] == pytest.approx(want.get(k, (None,) * 3), abs=1e-12)
    table.deliver_again(withdrawn, shares)
    assert sorted(table.read().collect()) == before and len(rewrites) == 3

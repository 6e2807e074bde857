import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refinery.catalog.layout import lookup_costs, write_grid
from refinery.session import fresh_dir


def made_rows(count):
    """Made-up rows: nulls in both columns, one day that many rows share, and scores that rise with the years."""
    rng = random.Random(count)
    rows = []
    for i in range(count):
        year = rng.randrange(1980, 2020)
        day = None if i % 7 == 0 else dt.date(2001, 1, 1) if i % 5 == 0 else dt.date(year, rng.randrange(1, 13), 3)
        rows.append((i, day, None if i % 6 == 0 else min(9.99, (year - 1980) / 5 + rng.random() * 3)))
    return rows


@pytest.mark.parametrize("count", [0, 1, 10, 63, 65, 3000])
def test_lookups_on_both_columns_skip_most_files(spark, count):
    rows, path = made_rows(count), fresh_dir(spark, "grid")
    df = spark.createDataFrame(rows, "id long, day date, score double")
    write_grid(df, path, "day", "score")
    stored = spark.read.schema(df.schema).parquet(path)
    assert Counter(map(tuple, stored.collect())) == Counter(rows)
    files = {}
    for row in stored.select("*", F.col("_metadata.file_path").alias("file")).collect():
        files.setdefault(row.file, []).append(row)
    assert len(files) == min(count, 64)
    assert max(map(len, files.values()), default=0) <= count // 64 + 2
    costs = lookup_costs(stored, {"day": F.year("day"), "score": F.floor("score")}).collect()
    for name, part in (("day", lambda day: day.year), ("score", int)):
        held = [[part(row[name]) for row in group if row[name] is not None] for group in files.values()]
        found = Counter(value for group in held for value in group)
        expected = {
            value: (n, sum(bool(group) and min(group) <= value <= max(group) for group in held), len(files))
            for value, n in found.items()
        }
        assert {row.lookup: tuple(row[2:]) for row in costs if row.column_name == name} == expected
    assert all(row.files_read <= row.files_total / 2 for row in costs if row.rows_found <= count / 10)


def test_more_files_for_larger_tables(spark):
    path = fresh_dir(spark, "grid")
    write_grid(spark.range(1000).withColumn("other", F.hash("id")), path, "id", "other", files=4, rows_per_file=10)
    assert spark.read.parquet(path).select("_metadata.file_path").distinct().count() == 100

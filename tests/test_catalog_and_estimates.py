"""Published descriptions and statistics, catalog side effects, and the estimating reports.

Estimates are checked against exact values computed here, within the error each promises.
"""

import math

import pytest
from pyspark.sql import functions as F

from refinery.catalog.tables import LoadError, describe_tables, load_tables, replace_table, reset_schema, truncate_reload
from refinery.operators.calendar import DIM_DAY_SCHEMA, dim_day
from refinery.session import fresh_dir, unique_name


def test_reset_drops_only_the_target_schema(spark, smallest):
    root = fresh_dir(spark, "catalog")
    target, other = unique_name("target"), unique_name("other")
    spark.sql(f"CREATE SCHEMA {target} LOCATION '{root}/{target}.db'")
    spark.sql(f"CREATE SCHEMA {other} LOCATION '{root}/{other}.db'")
    replace_table(spark.range(3), f"{target}.stale")
    replace_table(spark.range(4), f"{other}.kept")
    reset_schema(spark, target, f"{root}/{target}.db")
    assert [t.name for t in spark.catalog.listTables(target) if not t.isTemporary] == []
    assert [t.name for t in spark.catalog.listTables(other) if not t.isTemporary] == ["kept"]
    replace_table(spark.range(2), f"{target}.stale")
    assert spark.table(f"{target}.stale").count() == 2


def test_reload_keeps_definition_and_description(spark):
    root = fresh_dir(spark, "catalog")
    schema = unique_name("cal")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{root}/{schema}.db'")
    name, location = f"{schema}.dim_day", f"{root}/{schema}.db/dim_day"
    truncate_reload(spark, name, dim_day(spark), location, DIM_DAY_SCHEMA)
    describe_tables(spark, {name: "Calendar 'with' quotes"}, {name: {"_date": "It's the day."}})
    truncate_reload(spark, name, dim_day(spark), location, DIM_DAY_SCHEMA)
    assert spark.catalog.getTable(name).description == "Calendar 'with' quotes"
    assert spark.table(name).count() == 29222
    assert spark.table(name).agg(F.count_distinct("day_key")).first()[0] == 29222


def test_failed_writes_are_collected_and_named(spark):
    schema = unique_name("load")
    root = fresh_dir(spark, "catalog")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{root}/{schema}.db'")
    tables = {"good": spark.range(3), "bad": spark.range(2)}
    targets = {"good": f"{schema}.good", "bad": f"nosuchschema_{schema}.bad"}
    with pytest.raises(LoadError) as err:
        load_tables(tables, targets)
    assert set(err.value.failed) == {"bad"}
    assert spark.table(f"{schema}.good").count() == 3


def test_sorted_layout_gives_disjoint_sorted_files(spark):
    from refinery.catalog.tables import write_sorted

    path = fresh_dir(spark, "sorted")
    write_sorted(dim_day(spark), path, "_date", files=6)
    rows = spark.read.parquet(path).select(F.input_file_name().alias("f"), "_date").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append(r._date)
    assert len(by_file) > 1 and sum(len(v) for v in by_file.values()) == 29222
    ranges = sorted((min(v), max(v)) for v in by_file.values())
    for dates in by_file.values():
        assert dates == sorted(dates)
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo

from collections import Counter

import pytest
from pyspark.sql import functions as F

from refinery.operators.joins import join_spread


def test_a_hot_key_is_joined_in_parts(spark):
    """One key holds a third of the left rows, many of them equal, and most of the right ones."""
    left = spark.range(3000).selectExpr("if(id % 3 = 0, 7, if(id % 50 = 1, null, id)) AS key", "id % 4 AS `a.b`")
    right = spark.range(200).selectExpr("if(id < 150, 7, id) AS key", "id AS part")
    plain = Counter(map(tuple, left.join(right, "key").collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        joined = join_spread(left, right, "key", rows_per_part=1500)
        assert joined.columns == ["key", "a.b", "part"]
        assert Counter(map(tuple, joined.collect())) == plain
        sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < sum(plain.values()) / 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_empty_and_clashing_inputs(spark):
    rows = spark.createDataFrame([(1, "x"), (None, "y")], "key long, name string")
    assert join_spread(rows, rows.limit(0).withColumnRenamed("name", "other"), "key").collect() == []
    assert [tuple(r) for r in join_spread(rows, rows.withColumnRenamed("name", "other"), "key").collect()] == [(1, "x", "x")]
    with pytest.raises(ValueError, match="name"):
        join_spread(rows, rows, "key")

"""The largest inner products against all products."""

import math
import random

from pyspark.sql import functions as F

from refinery.llm.inner_product_search import largest_products


def all_products(rows, k):
    vectors = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    expected = []
    for query, q in vectors:
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query)
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(expected)


def check(table, k=5):
    rows = [(r.vec_id, r.embedding) for r in table.select("vec_id", "embedding").collect()]
    found = largest_products(table, F.col("vec_id") % 50 == 0, k)
    assert sorted(map(tuple, found.collect())) == all_products(rows, k)


def test_products_of_the_embeddings(spark, smallest):
    check(spark.read.parquet(f"{smallest}/embeddings.parquet"))


def test_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * 3 ** (i % 4) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.0, 2.0, 3.0, 0.0, 0.0, 0.0]) for i in range(450, 600)]  # ties
    rows += [(1000, None), (1001, []), (1050, [0.0] * 6), (1100, [1.0, None]), (1150, [float("nan")])]
    rows += [(1200, [float("inf")]), (None, [9.0] * 6), (1250, [5.0, 5.0])]
    table = spark.createDataFrame(
        [(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, id int, pivot string"
    )
    check(table)
    check(table.limit(3))
    check(table.limit(0))


def test_repeated_query_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(200)]
    rows += [rows[0], rows[0], (50, [3.0, 0.0, 0.0, 1.0])]
    check(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))

"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node that it reaches.

    ``links`` holds node pairs in its first two columns, in any direction; repeats, self-links and
    nulls are ignored. Returns ``node, component`` for each node that has a link to another one.

    Each round points a node's larger neighbours, then its smaller ones, at the smallest node
    around it. Chains halve, so the number of rounds grows with the logarithm of the longest
    chain, and the number of links never grows.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    pointers = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    pointers = staged(pointers, "links")
    state = _state(pointers)
    while True:
        pointers = staged(_towards_smallest(pointers), "links")
        before, state = state, _state(pointers)
        if state == before:
            return pointers


def _towards_smallest(pointers: DataFrame) -> DataFrame:
    both = pointers.unionByName(
        pointers.select(F.col("component").alias("node"), F.col("node").alias("component"))
    )
    smallest = both.groupBy("node").agg(F.min("component").alias("least"))
    larger = (
        both.join(smallest, "node")
        .where(F.col("component") > F.col("node"))
        .select(
            F.col("component").alias("node"),
            F.least("node", "least").alias("component"),
        )
        .distinct()
    )
    smallest = larger.groupBy("node").agg(F.min("component").alias("least"))
    smaller = (
        larger.join(smallest, "node")
        .where(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return smaller.unionByName(
        smallest.select("node", F.col("least").alias("component"))
    ).distinct()


def _state(pointers: DataFrame) -> tuple:
    return tuple(
        pointers.agg(
            F.count("*"),
            F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")),
        ).first()
    )

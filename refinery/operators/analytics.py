"""Summaries over the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.names import qcol


def histogram_mean(votes: DataFrame, labels: Sequence[int], key: str) -> DataFrame:
    """Per histogram row: ``votes_total`` (sum of present buckets, null if none) and ``vote_mean``.

    ``vote_mean`` is the sum of ``k * bucket k`` over ``votes_total``; null when the total is
    null or zero.
    """
    total = None
    weighted = None
    any_present = None
    for k in labels:
        b = qcol(str(k))
        total = F.coalesce(b, F.lit(0.0)) if total is None else total + F.coalesce(b, F.lit(0.0))
        w = F.coalesce(b, F.lit(0.0)) * F.lit(float(k))
        weighted = w if weighted is None else weighted + w
        any_present = b.isNotNull() if any_present is None else any_present | b.isNotNull()
    votes_total = F.when(any_present, total)
    return votes.select(
        qcol(key),
        votes_total.alias("votes_total"),
        F.when(votes_total != 0, weighted / votes_total).alias("vote_mean"),
    )


def score_against_histogram(votes: DataFrame, titles: DataFrame, labels: Sequence[int], key: str, score: str) -> DataFrame:
    """Each histogram row left-joined with its title's score, and the gap between the two."""
    means = histogram_mean(votes, labels, key)
    joined = means.join(titles.select(qcol(key), qcol(score)), on=key, how="left")
    return joined.withColumn("score_gap", F.col("vote_mean") - qcol(score))


def group_summary(titles: DataFrame, groups: Sequence[str], count_name: str, sums: Sequence[str], means: Sequence[str]) -> DataFrame:
    """Rows, sums and means of present values per group, grouping values taken exactly as stored."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.sum(qcol(c)).alias(c) for c in sums]
    aggs += [F.avg(qcol(c)).alias(f"mean_{c}") for c in means]
    return titles.groupBy(*[qcol(g) for g in groups]).agg(*aggs)


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact ``rows`` and a HyperLogLog++ estimate of distinct non-null ``column``.

    The sketch is merged from per-partition partial sketches, so the cost is one small buffer
    per group and partition regardless of how many distinct values there are.
    """
    return df.groupBy(qcol(group)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(qcol(column), rsd).alias("approx_distinct"),
    )


def approx_quantiles_by(
    df: DataFrame, group: str, column: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``column`` (rank error ~ n/accuracy)."""
    q = F.percentile_approx(qcol(column), list(probabilities), accuracy)
    out = df.groupBy(qcol(group)).agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
    return out.select(
        qcol(group), "rows", *[F.col("__q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)]
    )

"""Replace a table in an external relational database with a DataFrame, and read it back.

Many databases reject NaN in floating columns, so NaN is sent as null. The write replaces the
table (definition and rows); the target schema must already exist. Spark opens one connection
per partition, so ``num_partitions`` caps the connections the database sees.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.clean import normalize_missing


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> None:
    """Replace ``table`` at ``url`` with ``df``, NaN written as null."""
    clean = normalize_missing(df, tokens=())
    (
        clean.coalesce(num_partitions)
        .write.mode("overwrite")
        .option("truncate", "false")
        .jdbc(url, table, properties=dict(properties or {}))
    )


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))

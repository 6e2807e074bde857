"""Shared steps: reading tables, cutting lineage in shared storage, small expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import fresh_dir

#: The six ASCII characters that separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Writers and readers hold a row group in memory; whole texts soon fill Parquet's usual 128 MB.
ROW_GROUP_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read and not a recomputation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") * F.lit(2.0**-53)

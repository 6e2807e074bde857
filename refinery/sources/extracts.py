"""The raw extracts, read with declared schemas.

Declaring the schema means a delivery with a changed type fails at the scan instead of
silently changing the published tables, and no inference pass reads the data twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def simple_schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` with simple types, usable before a session exists."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[dtype]))
    return T.StructType(fields)


TITLES_SCHEMA = simple_schema(
    "id bigint, title string, status string, rating string, score double, favorites bigint, "
    "airing string, aired_from string, aired_to string, load_date string, src_file string, src_line bigint"
)
STATS_SCHEMA = simple_schema(
    "anime_id bigint, watching bigint, completed bigint, on_hold bigint, dropped bigint, "
    "plan_to_watch bigint, total bigint, load_date string, src_file string, src_line bigint"
)
SCORES_SCHEMA = simple_schema(
    "anime_id bigint, score bigint, votes bigint, percentage double, load_date string, src_file string, src_line bigint"
)
FILES_SCHEMA = simple_schema("file_name string, kind string, body string")

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "anime_titles": TITLES_SCHEMA,
    "title_stats": STATS_SCHEMA,
    "title_scores": SCORES_SCHEMA,
    "extract_files": FILES_SCHEMA,
}


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``data_dir`` as Parquet with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(extract_path(data_dir, name))


def read_extracts(spark: SparkSession, data_dir: str, names=("anime_titles", "title_stats", "title_scores")) -> dict[str, DataFrame]:
    return {n: read_extract(spark, data_dir, n) for n in names}

"""Streaming versions of the catalogue loads, fed by delivery files landing in a folder.

- ``start_scores``: the cleaned ``scores`` table, last delivered cell per (title, score).
- ``start_titles``: the cleaned ``all_anime`` table, last delivered row per title.
- ``start_votes``: ``scores`` plus the vote-count histogram table, whose rows are rebuilt for
  the titles each micro-batch touches and merged in the same batch.
- ``start_quarantine``: undecodable dates and flags of delivered title rows, appended once each.

Every query keeps its progress and state in a checkpoint folder under ``root`` and can be
stopped and restarted at any point; see ``refinery.streaming.keep_last``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.clean import quarantine_values
from refinery.plans.catalogue import (
    ORDER,
    SCORES_COLUMNS,
    TITLE_COLUMNS,
    clean_scores,
    clean_titles,
    load_catalogue,
    votes_table,
)
from refinery.sources.extracts import SCORES_SCHEMA, TITLES_SCHEMA
from refinery.operators.merge import BucketedTable
from refinery.streaming.keep_last import BATCH_BYTES, read_stream, start_dedup_append, start_keep_last

SCORE_KEYS = ("anime_id", "score")
TITLE_KEYS = ("anime_id",)
QUARANTINE_KEYS = ("src_file", "src_line", "column_name")


def _paths(root: str, name: str) -> tuple[str, str]:
    return f"{root.rstrip('/')}/{name}", f"{root.rstrip('/')}/_checkpoints/{name}"


def _stored(spark: SparkSession, root: str, name: str, schema: T.StructType) -> BucketedTable:
    return BucketedTable(spark, _paths(root, name)[0], schema, "anime_id")


def _cleaned(raw: DataFrame, clean) -> DataFrame:
    return clean(raw, load_catalogue(), dedupe=False, keep_order_columns=True)


def _scores(spark: SparkSession, root: str) -> BucketedTable:
    return _stored(spark, root, "scores", _cleaned(spark.createDataFrame([], SCORES_SCHEMA), clean_scores).schema)


def _titles(spark: SparkSession, root: str) -> BucketedTable:
    return _stored(spark, root, "all_anime", _cleaned(spark.createDataFrame([], TITLES_SCHEMA), clean_titles).schema)


def _votes(spark: SparkSession, root: str) -> BucketedTable:
    cat = load_catalogue()
    empty = clean_scores(spark.createDataFrame([], SCORES_SCHEMA), cat)
    return _stored(spark, root, "anime_votes_raw", votes_table(empty, cat.votes).schema)


def start_scores(
    spark: SparkSession, landing: str, root: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True, on_merged=None
) -> StreamingQuery:
    cleaned = _cleaned(read_stream(spark, landing, SCORES_SCHEMA, batch_bytes), clean_scores)
    checkpoint = _paths(root, "scores")[1]
    return start_keep_last(cleaned, SCORE_KEYS, ORDER, _scores(spark, root), checkpoint, on_merged, available_now)


def scores_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored ``scores`` table as of the last merged micro-batch."""
    return _scores(spark, root).read().select(*SCORES_COLUMNS)


def start_titles(spark: SparkSession, landing: str, root: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    cleaned = _cleaned(read_stream(spark, landing, TITLES_SCHEMA, batch_bytes), clean_titles)
    checkpoint = _paths(root, "all_anime")[1]
    return start_keep_last(cleaned, TITLE_KEYS, ORDER, _titles(spark, root), checkpoint, available_now=available_now)


def titles_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored ``all_anime`` table as of the last merged micro-batch."""
    return _titles(spark, root).read().select(*TITLE_COLUMNS)


def start_votes(spark: SparkSession, landing: str, root: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Cells as in ``start_scores``; after each merge the touched titles' histogram rows are rebuilt.

    A touched title whose cells no longer hold any vote count loses its row.
    """
    votes, histogram = _votes(spark, root), load_catalogue().votes

    def rebuild(changed: DataFrame, cells: BucketedTable) -> None:
        touched = changed.select("anime_id").filter(F.col("anime_id").isNotNull()).distinct()
        votes.replace(touched, votes_table(cells.read(only=touched), histogram))

    return start_scores(spark, landing, root, batch_bytes, available_now, on_merged=rebuild)


def votes_table_stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored vote-count histogram table as of the last merged micro-batch."""
    return _votes(spark, root).read()


def start_quarantine(spark: SparkSession, landing: str, root: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, landing, TITLES_SCHEMA, batch_bytes)
    bad = quarantine_values(
        stream, ("aired_from", "aired_to", "load_date"), {"airing": ("t", "f")}, row_keys=ORDER, carry=("id",)
    ).select("src_file", "src_line", "column_name", "id", "reason", "raw_value")
    table, checkpoint = _paths(root, "all_anime_quarantine")
    return start_dedup_append(bad, QUARANTINE_KEYS, table, checkpoint, available_now=available_now)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root, "all_anime_quarantine")[0])


__all__ = [
    "start_scores",
    "scores_table",
    "start_titles",
    "titles_table",
    "start_votes",
    "votes_table_stored",
    "start_quarantine",
    "quarantine_table",
]

"""Prepare a documents table for training: each stage keeps what the next one works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.exact_duplicates import exact_duplicates
from refinery.llm.languages import UNDETERMINED, trained_field, with_language
from refinery.llm.mixing import mixed_documents
from refinery.llm.near_duplicates import near_duplicates
from refinery.llm.packing import packed_documents
from refinery.llm.staging import read_table, staged
from refinery.llm.token_ids import tokenizer_file

KEY = "row_key"
#: With four languages this is well above chance; even short or mixed texts in a known one have more.
LEAST_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages.

    Those are texts that are null or hold no letter, and texts of which no language has ``LEAST_SHARE`` of the
    words. Repeated rows are judged alike. Without any labelled text nothing is known, and no document stays.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = with_language(rows, trained_field(docs))
    known = (found["language.language"] != UNDETERMINED) & (found["language.score"] >= LEAST_SHARE)
    return found.where(known).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: that with the smallest id, and one row of it.

    Null and empty texts equal each other.
    """
    keyed = _with_key(docs)
    kept = exact_duplicates(keyed, id_col=KEY).where("kept")
    return keyed.join(kept.select(KEY), KEY, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it.

    Texts without words are near copies of each other.
    """
    keyed = _with_key(docs)
    kept = near_duplicates(keyed, id_col=KEY).where(f"{KEY} = component_id")
    return keyed.join(kept.select(KEY), KEY, "left_semi").select(docs.columns)


def _with_key(docs: DataFrame) -> DataFrame:
    """Add a key that no two rows share, even if they repeat an id or have none.

    It is the id and the row's place in the Parquet files that ``docs`` was read from.
    """
    return docs.withColumn(KEY, F.struct("doc_id", "_metadata.file_name", "_metadata.row_index"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Documents without a source form one of their own. Repeated rows each count.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024; a row that repeats is packed each time."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the documents of ``data_dir`` through all stages; each one's result is written and reread."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

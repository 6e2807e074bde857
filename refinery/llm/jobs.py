"""Corpus jobs over the tables in one folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.exact_duplicates import exact_duplicates
from refinery.llm.id_files import read_id_files, write_id_files
from refinery.llm.inner_product_search import largest_products
from refinery.llm.language_model import scored_documents, trained_model, word_counts
from refinery.llm.languages import trained_field, with_language
from refinery.llm.mixing import planned_mixture
from refinery.llm.near_duplicates import near_duplicates
from refinery.llm.packing import packed_documents
from refinery.llm.personal_data import FORMS, personal_data, span_list
from refinery.llm.staging import read_table, staged
from refinery.llm.token_ids import tokenizer_file
from refinery.llm.url_templates import Rule, judged_urls
from refinery.llm.whitening import whitened_embeddings
from refinery.session import fresh_dir

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the equal document that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words the mixture of all sources takes."""
    mixture = planned_mixture(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id",
        "mixture.size",
        "mixture.source_size",
        "mixture.target",
        (F.col("mixture.size") * F.size("mixture.shards")).alias("taken"),
        "mixture.shards",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its place in the packed sequences and a checksum of its ids."""
    pieces = packed_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _held_out(parts: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language as predicted from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(4, 2))
    field = trained_field(docs.where("not held_out"))
    return with_language(docs, field).select(
        "doc_id",
        "held_out",
        F.col("language.language").alias("lang_pred"),
        "language.score",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of identifiers of each known form and the places of all found."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    counts = [
        F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(FORMS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list("known"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
    )


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place among all token ids and their checksum, read back from the id files."""
    path = fresh_dir(spark, "token-ids")
    write_id_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_id_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner products."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_products(vectors, F.col("vec_id") % 50 == 0)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability under a model that four fifths of the documents taught."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", _held_out(5, 1).alias("held_out"))
    training = docs.where("not held_out")
    counts = staged(word_counts(training), "word-counts")
    scored = scored_documents(docs, counts, trained_model(training, counts))
    return scored.select("doc_id", "held_out", "likelihood.*")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its url may be used."""
    return judged_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its eight leading principal components at unit variance."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"))

"""The catalogue's extracts from delivered CSV files, bound by kind: titles, stats, scores.

Each kind's files are parsed with its header (long records dropped, short ones padded, missing
tokens null), column types are inferred from all kept values, and (file name, record number)
take the place of (src_file, src_line), so the rest of the job runs unchanged and "last
delivered" means the same thing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.csv import KIND_COLUMNS, collect_types, decode_records, infer_types, read_sources

KIND_EXTRACTS = {"titles": "anime_titles", "stats": "title_stats", "scores": "title_scores"}


class MissingSourceError(FileNotFoundError):
    """A needed CSV source does not exist; nothing has been written."""


def csv_extracts(spark: SparkSession, sources: Mapping[str, str | Sequence[str]]) -> dict[str, DataFrame]:
    """Typed extracts from CSV sources keyed by kind; fails naming every missing source."""
    found, missing = read_sources(spark, sources, {k: KIND_COLUMNS[k] for k in sources})
    if missing:
        raise MissingSourceError(f"missing CSV sources: {', '.join(sorted(missing))}")
    out = {}
    for kind, records in found.items():
        types = collect_types(infer_types(records, KIND_COLUMNS[kind]))
        decoded = decode_records(records, types)
        out[KIND_EXTRACTS[kind]] = decoded.withColumnRenamed("file_name", "src_file").withColumnRenamed(
            "record_no", "src_line"
        )
    return out

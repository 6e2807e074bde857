"""The anime catalogue: cleaned titles, list-status counts and score histograms, and their joins.

Three raw extracts (titles, per-title list-status counts, per-title score histograms) become
seven published tables:

- ``all_anime``, ``stats`` and ``scores``: each extract cleaned, keeping the last delivered row
  per key, where "last" means the greatest (delivery file, record position).
- ``anime_votes_raw`` and ``anime_votes_pct``: the histogram cells pivoted to one row per title
  with ten columns for scores 1 to 10, as mean vote counts and mean vote shares.
- ``anime_stats_and_scores_raw`` and ``anime_stats_and_scores_pct``: titles, a histogram table
  and the list-status counts inner-joined on the title id, 26 columns per title.

Every table is a lazy plan over the extracts; nothing runs until a caller writes or collects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from refinery.operators.clean import normalize_missing, project_columns
from refinery.operators.joins import join_with_precedence
from refinery.operators.reshape import histogram_table
from refinery.spec import CleanSpec, check_keys, clean_table, load_yaml

SPEC_PATH = Path(__file__).with_name("catalogue.yml")
ORDER = ("src_file", "src_line")

TITLE_COLUMNS = (
    "anime_id", "anime_title", "status", "rating", "score", "favorites",
    "airing", "aired_from", "aired_to", "load_date",
)
STATS_COLUMNS = ("anime_id", "watching", "completed", "on_hold", "dropped", "plan_to_watch", "total", "load_date")
SCORES_COLUMNS = ("anime_id", "score", "votes", "percentage", "load_date")
LIST_STATES = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")
SCORE_LABELS = tuple(range(1, 11))

TABLE_ORDER = (
    "all_anime", "stats", "scores", "anime_votes_raw", "anime_votes_pct",
    "anime_stats_and_scores_raw", "anime_stats_and_scores_pct",
)
#: What each of these tables is to a catalogue spec, in the same order.
TABLE_ROLES = ("titles", "stats", "scores", "votes", "shares", "wide_votes", "wide_shares")
KINDS = ("titles", "stats", "scores")
CALENDAR_TABLE = "dim_day"


@dataclass(frozen=True)
class Histogram:
    """One histogram table: the mean of ``value`` per title and score bucket."""

    value: str
    buckets: tuple[int, ...]
    load_date: dt.date


@dataclass(frozen=True)
class Catalogue:
    """What a refresh publishes: cleaning steps per extract, the histograms, and all names."""

    schema: str
    tables: Mapping[str, str]
    titles: CleanSpec
    stats: CleanSpec
    scores: CleanSpec
    votes: Histogram
    shares: Histogram
    wide_columns: tuple[str, ...]
    sources: Mapping[str, str]

    def table_names(self) -> dict[str, str]:
        """This catalogue's name for each table, keyed by the packaged catalogue's name."""
        return dict(zip(TABLE_ORDER, (self.tables[role] for role in TABLE_ROLES), strict=True))


def catalogue_from(spec: Mapping[str, Any]) -> Catalogue:
    """Validate a spec of the form that ``catalogue.yml`` shows; fails on any unknown or missing key."""
    required = ("schema", "tables", "buckets", "histogram_date", "clean")
    check_keys("catalogue", spec, (*required, "sources", "wide_columns"))
    check_keys("tables", spec["tables"], TABLE_ROLES)
    check_keys("clean", spec["clean"], KINDS)
    check_keys("buckets", spec["buckets"], ("lowest", "highest"))
    check_keys("sources", spec.get("sources") or {}, KINDS)
    missing = [r for r in TABLE_ROLES if r not in spec["tables"]] + [k for k in KINDS if k not in spec["clean"]]
    if missing:
        raise ValueError(f"the catalogue spec names no {', '.join(missing)}")
    buckets = tuple(range(spec["buckets"]["lowest"], spec["buckets"]["highest"] + 1))
    load_date = dt.date.fromisoformat(str(spec["histogram_date"]))
    every = dict.fromkeys(("anime_id", "load_date", *TITLE_COLUMNS, *STATS_COLUMNS))
    return Catalogue(
        schema=spec["schema"],
        tables=dict(spec["tables"]),
        **{kind: CleanSpec.from_mapping(kind, spec["clean"][kind]) for kind in KINDS},
        votes=Histogram("votes", buckets, load_date),
        shares=Histogram("percentage", buckets, load_date),
        wide_columns=(*(spec.get("wide_columns") or every), *map(str, buckets)),
        sources=dict(spec.get("sources") or {}),
    )


def load_catalogue(path_or_text: str | None = None) -> Catalogue:
    """The catalogue spec from YAML (default: the packaged ``catalogue.yml``), validated."""
    return catalogue_from(load_yaml(str(path_or_text or SPEC_PATH)))


def _narrowed(raw: DataFrame, spec: CleanSpec, wanted) -> tuple[DataFrame, CleanSpec]:
    """Keep only the raw columns behind ``wanted`` output columns, plus keys and delivery order.

    The deduplication struct then carries only those columns, and the scan reads only them.
    """
    back = {new: old for old, new in spec.rename.items()}
    needed = {back.get(c, c) for c in [*wanted, *spec.dupe_index]} | set(ORDER)
    narrowed = raw.select(*[c for c in raw.columns if c in needed])
    present = {spec.rename.get(c, c) for c in narrowed.columns}
    reduced = CleanSpec(
        rename={k: v for k, v in spec.rename.items() if k in narrowed.columns},
        values={k: v for k, v in spec.values.items() if k in present},
        datecols=tuple(c for c in spec.datecols if c in present),
        dupe_index=spec.dupe_index,
        keep=spec.keep,
    )
    return narrowed, reduced


def clean_extract(
    raw: DataFrame,
    spec: CleanSpec,
    columns,
    dedupe: bool = True,
    keep_order_columns: bool = False,
    only=None,
) -> DataFrame:
    """Null missing tokens and NaN, apply the spec's clean, and keep ``columns`` in order.

    The delivery-order columns are left untouched by the token rule; they decide which row is
    last and are dropped unless ``keep_order_columns`` is set. ``only`` narrows the output to
    some of ``columns`` (in that order), reading and deduplicating just what they need.
    """
    if only is not None:
        raw, spec = _narrowed(raw, spec, only)
        columns = [c for c in only]
    order = [c for c in ORDER if c in raw.columns]
    normalized = normalize_missing(raw, exclude=order)
    cleaned = clean_table(normalized, spec, ORDER, dedupe=dedupe, keep_order_columns=keep_order_columns)
    extra = [c for c in order if keep_order_columns]
    return project_columns(cleaned, [*columns, *extra])


def clean_titles(raw: DataFrame, cat: Catalogue, dedupe: bool = True, keep_order_columns: bool = False, only=None) -> DataFrame:
    """``all_anime``: tokens nulled, renamed, airing decoded, dates normalised, last row per title."""
    return clean_extract(raw, cat.titles, TITLE_COLUMNS, dedupe, keep_order_columns, only)


def clean_stats(raw: DataFrame, cat: Catalogue, dedupe: bool = True, keep_order_columns: bool = False, only=None) -> DataFrame:
    """``stats``: load date as a date, last delivered row per title; counters as delivered."""
    return clean_extract(raw, cat.stats, STATS_COLUMNS, dedupe, keep_order_columns, only)


def clean_scores(raw: DataFrame, cat: Catalogue, dedupe: bool = True, keep_order_columns: bool = False, only=None) -> DataFrame:
    """``scores``: load date as a date, NaN share as null, last delivered cell per title and score."""
    return clean_extract(raw, cat.scores, SCORES_COLUMNS, dedupe, keep_order_columns, only)


def votes_table(scores: DataFrame, histogram: Histogram) -> DataFrame:
    """A histogram table: one row per title, a mean value per score bucket, stamped load date."""
    buckets = histogram.buckets
    return histogram_table(
        scores, "anime_id", "score", histogram.value, buckets, "load_date", histogram.load_date,
        ("anime_id", "load_date", *buckets),
    )


def wide_table(titles: DataFrame, votes: DataFrame, stats: DataFrame, cat: Catalogue) -> DataFrame:
    """Titles, a histogram table and list-status counts inner-joined on the title; titles' columns win."""
    return project_columns(join_with_precedence([titles, votes, stats], ["anime_id"], "inner"), cat.wide_columns)


def build_tables(extracts: Mapping[str, DataFrame], cat: Catalogue, dedupe: bool = True) -> dict[str, DataFrame]:
    """The seven published tables as lazy plans, keyed by table name, in publishing order."""
    titles = clean_titles(extracts["anime_titles"], cat, dedupe)
    stats = clean_stats(extracts["title_stats"], cat, dedupe)
    scores = clean_scores(extracts["title_scores"], cat, dedupe)
    return assemble_tables(titles, stats, scores, cat)


def assemble_tables(
    titles: DataFrame, stats: DataFrame, scores: DataFrame, cat: Catalogue, keep=None
) -> dict[str, DataFrame]:
    """Derive the histogram and wide tables from the three cleaned tables.

    ``keep``, when given, is applied to each histogram table before the wide tables use it
    (for example ``DataFrame.checkpoint``), so each pivot is computed once, not twice.
    """
    votes, shares = votes_table(scores, cat.votes), votes_table(scores, cat.shares)
    if keep is not None:
        votes, shares = keep(votes), keep(shares)
    by_role = {
        "titles": titles,
        "stats": stats,
        "scores": scores,
        "votes": votes,
        "shares": shares,
        "wide_votes": wide_table(titles, votes, stats, cat),
        "wide_shares": wide_table(titles, shares, stats, cat),
    }
    return {cat.tables[role]: table for role, table in by_role.items()}


# Descriptions attached to the published tables after loading, in this library's own words.
TABLE_DESCRIPTIONS = {
    "all_anime": "Every catalogued anime title, one row per title, as of its latest delivered extract. "
                 "Useful as the main dimension for title-level work.",
    "anime_stats_and_scores_raw": "Each title with its list-status counts and its score histogram; "
                                  "columns '1' to '10' hold the number of votes given each score.",
    "anime_stats_and_scores_pct": "Each title with its list-status counts and its score histogram; "
                                  "columns '1' to '10' hold each score's share of the title's votes, in percent.",
}

_TITLE_COLUMN_TEXT = {
    "anime_id": "Identifier of the title, unique in this table.",
    "anime_title": "Title as delivered; may hold any script, commas or quotes.",
    "status": "Airing status as delivered, e.g. 'Finished Airing', 'Currently Airing' or 'Not yet aired'.",
    "rating": "Audience rating label as delivered, e.g. 'Teens 13+'.",
    "score": "Mean user score of the title, from 1 to 10; null when unscored.",
    "favorites": "Number of users who marked the title as a favourite.",
    "airing": "True while the title is airing, false otherwise; null when the flag was not 't' or 'f'.",
    "aired_from": "Date the title started airing; null when unknown.",
    "aired_to": "Date the title finished airing; null while airing or when unknown.",
}
_STATS_COLUMN_TEXT = {
    "anime_id": "Identifier of the title the counts belong to.",
    "watching": "Users currently watching the title.",
    "completed": "Users who completed the title.",
    "on_hold": "Users who put the title on hold.",
    "dropped": "Users who dropped the title.",
    "plan_to_watch": "Users who plan to watch the title.",
    "total": "Users with the title on their list in any state, as delivered.",
    "load_date": "Date the list-status counts were extracted.",
}
_SCORES_COLUMN_TEXT = {
    "anime_id": "Identifier of the title the histogram cell belongs to.",
    "score": "Score bucket the votes were given, normally 1 to 10.",
    "votes": "Number of users who gave the title this score.",
    "percentage": "This score's share of the title's votes, in percent.",
    "load_date": "Date the histogram cell was extracted.",
}
_WIDE_COLUMN_TEXT = {
    **{k: v for k, v in _TITLE_COLUMN_TEXT.items()},
    "load_date": "Date the title's row was extracted (the titles extract's date).",
    "watching": _STATS_COLUMN_TEXT["watching"],
    "completed": _STATS_COLUMN_TEXT["completed"],
    "on_hold": _STATS_COLUMN_TEXT["on_hold"],
    "dropped": _STATS_COLUMN_TEXT["dropped"],
    "plan_to_watch": _STATS_COLUMN_TEXT["plan_to_watch"],
    "total": _STATS_COLUMN_TEXT["total"],
}
COLUMN_DESCRIPTIONS = {
    "all_anime": _TITLE_COLUMN_TEXT,
    "stats": _STATS_COLUMN_TEXT,
    "scores": _SCORES_COLUMN_TEXT,
    "anime_stats_and_scores_raw": _WIDE_COLUMN_TEXT,
    "anime_stats_and_scores_pct": _WIDE_COLUMN_TEXT,
}
# Tables whose column statistics are computed after loading (the histogram tables get none).
ANALYZED_TABLES = (
    CALENDAR_TABLE, "all_anime", "stats", "scores", "anime_stats_and_scores_raw", "anime_stats_and_scores_pct",
)

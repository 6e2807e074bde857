"""SQL stating what the jobs return, for DuckDB over the raw extracts registered as views.

Each constant is one self-contained query over the views ``anime_titles``, ``title_stats``,
``title_scores`` and ``extract_files``, written independently of the Spark code (window
functions and plain aggregates instead of the jobs' skew-safe aggregates), so that comparing
the two checks the jobs. ``QUERIES`` maps job names to them. Output types are cast to the
jobs' Spark types.
"""

from __future__ import annotations

from refinery.functions.tokens import MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?)?$"


def _date(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '{_ISO}', 1) AS DATE)"


def _text(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _num(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


_LABELS = range(1, 11)

# Cleaned titles, every delivered row, with the delivery position kept as rn (1 = last).
TITLES_ROWS = f"""
SELECT id AS anime_id, {_text('title')} AS anime_title, {_text('status')} AS status,
       {_text('rating')} AS rating, {_num('score')} AS score, favorites,
       CASE airing WHEN 't' THEN true WHEN 'f' THEN false END AS airing,
       {_date('aired_from')} AS aired_from, {_date('aired_to')} AS aired_to, {_date('load_date')} AS load_date,
       row_number() OVER (PARTITION BY id ORDER BY src_file DESC, src_line DESC) AS rn
FROM anime_titles"""
TITLES_CLEAN = f"""
SELECT anime_id, anime_title, status, rating, score, favorites, airing, aired_from, aired_to, load_date
FROM ({TITLES_ROWS}) WHERE rn = 1"""
TITLES_ALL = f"""
SELECT anime_id, anime_title, status, rating, score, favorites, airing, aired_from, aired_to, load_date
FROM ({TITLES_ROWS})"""

STATS_ROWS = f"""
SELECT anime_id, watching, completed, on_hold, dropped, plan_to_watch, total, {_date('load_date')} AS load_date,
       row_number() OVER (PARTITION BY anime_id ORDER BY src_file DESC, src_line DESC) AS rn
FROM title_stats"""
STATS_CLEAN = f"""
SELECT anime_id, watching, completed, on_hold, dropped, plan_to_watch, total, load_date
FROM ({STATS_ROWS}) WHERE rn = 1"""

SCORES_ROWS = f"""
SELECT anime_id, score, votes, {_num('percentage')} AS percentage, {_date('load_date')} AS load_date,
       row_number() OVER (PARTITION BY anime_id, score ORDER BY src_file DESC, src_line DESC) AS rn
FROM title_scores"""
SCORES_CLEAN = f"""
SELECT anime_id, score, votes, percentage, load_date FROM ({SCORES_ROWS}) WHERE rn = 1"""
SCORES_ALL = f"""
SELECT anime_id, score, votes, percentage, load_date FROM ({SCORES_ROWS})"""


def _votes(cells: str, value: str) -> str:
    buckets = ", ".join(f'avg(CASE WHEN score = {k} THEN {value} END)::DOUBLE AS "{k}"' for k in _LABELS)
    return f"""
SELECT anime_id, DATE '2022-06-27' AS load_date, {buckets}
FROM ({cells})
WHERE anime_id IS NOT NULL AND score IS NOT NULL AND {value} IS NOT NULL AND NOT isnan({value})
GROUP BY anime_id"""


VOTES_RAW = _votes(SCORES_CLEAN, "votes")
VOTES_PCT = _votes(SCORES_CLEAN, "percentage")

_WIDE_COLUMNS = (
    "t.anime_id, t.load_date, t.anime_title, t.status, t.rating, t.score, t.favorites, t.airing, "
    "t.aired_from, t.aired_to, s.watching, s.completed, s.on_hold, s.dropped, s.plan_to_watch, s.total, "
    + ", ".join(f'v."{k}"' for k in _LABELS)
)


def _wide(titles: str, votes: str, stats: str) -> str:
    return f"""
SELECT {_WIDE_COLUMNS}
FROM ({titles}) t JOIN ({votes}) v ON t.anime_id = v.anime_id JOIN ({stats}) s ON t.anime_id = s.anime_id"""


WIDE_RAW = _wide(TITLES_CLEAN, VOTES_RAW, STATS_CLEAN)
WIDE_PCT = _wide(TITLES_CLEAN, VOTES_PCT, STATS_CLEAN)


def _pad(expr: str) -> str:
    return f"rpad({expr}, 9, ' ')"


def _attributes(d: str) -> str:
    return f"""
  day({d})::INT AS day_of_month, month({d})::INT AS month_num, quarter({d})::INT AS quarter,
  year({d})::INT AS _year, {_pad(f"strftime({d}, '%B')")} AS month_name, {_pad(f"strftime({d}, '%A')")} AS day_of_week,
  dayofyear({d})::INT AS day_of_year, week({d})::INT AS week_of_year,
  (date_diff('day', date_trunc('quarter', {d})::DATE, {d}) + 1)::INT AS day_of_quarter,
  {_pad(f"strftime(date_trunc('month', {d})::DATE, '%A')")} AS month_start_day,
  {_pad(f"strftime(last_day({d}), '%A')")} AS month_end_day,
  day(last_day({d}))::INT AS last_day_of_month,
  dayofyear(make_date(year({d}), 12, 31))::INT AS total_days_in_year"""


def _series(start: str, days: int) -> str:
    return f"SELECT (2 + range)::INT AS day_key, (DATE '{start}' + range::INT) AS _date FROM range({days})"


_SENTINEL = (
    "SELECT 1::INT AS day_key, DATE '1000-12-31' AS _date, "
    + ", ".join(f"NULL::{t} AS {n}" for n, t in [
        ("day_of_month", "INT"), ("month_num", "INT"), ("quarter", "INT"), ("_year", "INT"),
        ("month_name", "VARCHAR"), ("day_of_week", "VARCHAR"), ("day_of_year", "INT"), ("week_of_year", "INT"),
        ("day_of_quarter", "INT"), ("month_start_day", "VARCHAR"), ("month_end_day", "VARCHAR"),
        ("last_day_of_month", "INT"), ("total_days_in_year", "INT"),
    ])
)


def _dim_day(start: str, days: int) -> str:
    return f"{_SENTINEL} UNION ALL SELECT day_key, _date, {_attributes('_date')} FROM ({_series(start, days)})"


DIM_DAY = _dim_day("1970-01-01", 29221)

AIR_DATES = f"""
SELECT aired_from AS _date FROM ({TITLES_CLEAN}) WHERE aired_from IS NOT NULL
UNION SELECT aired_to FROM ({TITLES_CLEAN}) WHERE aired_to IS NOT NULL"""


def _bad(column: str, reason: str, condition: str) -> str:
    return (
        f"SELECT src_file, src_line, '{column}' AS column_name, id, '{reason}' AS reason, {column} AS raw_value "
        f"FROM (SELECT DISTINCT src_file, src_line, id, airing, aired_from, aired_to, load_date FROM anime_titles) "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN {_TOKENS} AND {condition}"
    )


QUARANTINE = " UNION ALL ".join(
    [_bad(c, "bad_date", f"{_date(c)} IS NULL") for c in ("aired_from", "aired_to", "load_date")]
    + [_bad("airing", "bad_flag", "airing NOT IN ('t', 'f')")]
)


def _backfill(partition: str, columns: str) -> str:
    pct = _num("percentage")
    return f"""
SELECT {columns},
       coalesce({pct}, first_value({pct} IGNORE NULLS) OVER (
           {partition} ORDER BY src_file, src_line ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS percentage
FROM title_scores"""


def _dedupe(direction: str) -> str:
    return f"""
SELECT anime_id, score, votes, percentage, load_date, src_file, src_line FROM (
  SELECT *, row_number() OVER (PARTITION BY anime_id, score ORDER BY src_file {direction}, src_line {direction}) AS rn
  FROM title_scores) WHERE rn = 1"""


_HEADERS = {
    "titles": "id,title,status,rating,score,favorites,airing,aired_from,aired_to,load_date",
    "stats": "anime_id,watching,completed,on_hold,dropped,plan_to_watch,total,load_date",
    "scores": "anime_id,score,votes,percentage,load_date",
}
_EXPECTED = "CASE kind " + " ".join(
    f"WHEN '{k}' THEN string_split('{v}', ',')" for k, v in _HEADERS.items()
) + " ELSE []::VARCHAR[] END"

_COUNTS_DEDUPED = f"""
SELECT 'all_anime' AS table_name, count(*) AS row_count FROM ({TITLES_CLEAN})
UNION ALL SELECT 'stats', count(*) FROM ({STATS_CLEAN})
UNION ALL SELECT 'scores', count(*) FROM ({SCORES_CLEAN})
UNION ALL SELECT 'anime_votes_raw', count(*) FROM ({VOTES_RAW})
UNION ALL SELECT 'anime_votes_pct', count(*) FROM ({VOTES_PCT})
UNION ALL SELECT 'anime_stats_and_scores_raw', count(*) FROM ({WIDE_RAW})
UNION ALL SELECT 'anime_stats_and_scores_pct', count(*) FROM ({WIDE_PCT})
UNION ALL SELECT 'dim_day', 29222"""

_STATS_ALL = (
    "SELECT anime_id, watching, completed, on_hold, dropped, plan_to_watch, total, "
    f"{_date('load_date')} AS load_date FROM title_stats"
)
_COUNTS_ALL_ROWS = f"""
SELECT 'all_anime' AS table_name, count(*) AS row_count FROM anime_titles
UNION ALL SELECT 'stats', count(*) FROM title_stats
UNION ALL SELECT 'scores', count(*) FROM title_scores
UNION ALL SELECT 'anime_votes_raw', count(*) FROM ({_votes(SCORES_ALL, 'votes')})
UNION ALL SELECT 'anime_votes_pct', count(*) FROM ({_votes(SCORES_ALL, 'percentage')})
UNION ALL SELECT 'anime_stats_and_scores_raw', count(*) FROM ({_wide(TITLES_ALL, _votes(SCORES_ALL, 'votes'), _STATS_ALL)})
UNION ALL SELECT 'anime_stats_and_scores_pct', count(*) FROM ({_wide(TITLES_ALL, _votes(SCORES_ALL, 'percentage'), _STATS_ALL)})
UNION ALL SELECT 'dim_day', 29222"""

_ATTRIBUTES = "anime_title, status, rating, score, favorites, airing, aired_from, aired_to"
TITLE_HISTORY = f"""
WITH days AS (
  SELECT *, row({_ATTRIBUTES}) AS state FROM ({TITLES_ROWS}) WHERE load_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anime_id, load_date ORDER BY rn) = 1),
compared AS (
  SELECT *, lag(load_date) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w AS starts
  FROM days WINDOW w AS (PARTITION BY anime_id ORDER BY load_date))
SELECT anime_id, {_ATTRIBUTES}, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY anime_id ORDER BY load_date) AS valid_to
FROM compared WHERE starts"""


def _timed(table: str, keys: str) -> str:
    """Rows with the time written in them, the last delivered one for each of ``keys`` and time."""
    return f"""
SELECT *, TRY_CAST(replace(substr(load_date, 1, 19), 'T', ' ') AS TIMESTAMP) AS moment FROM {table}
WHERE anime_id IS NOT NULL AND {_date('load_date')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {keys}, moment ORDER BY src_file DESC, src_line DESC) = 1"""


SCORE_STATS_AS_OF = f"""
WITH h AS (SELECT anime_id, moment, (sum(votes) FILTER (WHERE score BETWEEN 1 AND 10))::BIGINT AS votes_total
           FROM ({_timed('title_scores', 'anime_id, score')}) GROUP BY anime_id, moment),
s AS ({_timed('title_stats', 'anime_id')})
SELECT h.anime_id, h.moment AS scored_at, votes_total, s.moment AS counted_at, completed, total,
       CASE WHEN total <> 0 THEN votes_total::DOUBLE / total END AS voter_share
FROM h ASOF LEFT JOIN s ON h.anime_id = s.anime_id AND h.moment >= s.moment"""

_TAKING = """
SELECT * FROM title_scores
WHERE anime_id IS NOT NULL AND score IS NOT NULL AND percentage IS NOT NULL AND NOT isnan(percentage)"""
WITHOUT_EACH_FILE = f"""
SELECT f.src_file, f.anime_id, count(t.src_file) AS rows_left,
       {", ".join(f'avg(CASE WHEN t.score = {k} THEN t.percentage END)::DOUBLE AS "{k}"' for k in _LABELS)}
FROM (SELECT DISTINCT src_file, anime_id FROM ({_TAKING})) f
LEFT JOIN ({_TAKING}) t ON t.anime_id = f.anime_id AND t.src_file <> f.src_file
GROUP BY f.src_file, f.anime_id"""

FACT_VOTES = f"""
WITH versions AS (
  SELECT 1 + row_number() OVER (ORDER BY valid_from, anime_id) AS title_key, anime_id, valid_from FROM ({TITLE_HISTORY})),
cells AS (
  SELECT DISTINCT src_file, src_line, anime_id, score, votes, {_num('percentage')} AS percentage, {_date('load_date')} AS day
  FROM title_scores)
SELECT c.src_file, c.src_line,
       coalesce(arg_max(title_key, valid_from) FILTER (valid_from <= day), arg_min(title_key, valid_from), 1) AS title_key,
       CASE WHEN any_value(day) BETWEEN DATE '1970-01-01' AND DATE '2050-01-01'
            THEN 2 + (any_value(day) - DATE '1970-01-01') ELSE 1 END::INT AS load_day_key,
       any_value(score) AS score, any_value(votes) AS votes, any_value(percentage) AS percentage
FROM cells c LEFT JOIN versions v ON v.anime_id = c.anime_id
GROUP BY c.src_file, c.src_line"""


def _delivered(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, src_file, count(*) AS rows, count(*) - count(DISTINCT src_line) AS repeats,
       count(DISTINCT src_line) - count(DISTINCT src_line) FILTER (last) AS replaced,
       count(DISTINCT src_line) FILTER (last) AS current
FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY src_file DESC, src_line DESC) = 1 AS last FROM {table})
GROUP BY src_file"""


DELIVERED_ROWS = " UNION ALL ".join(
    _delivered(table, keys)
    for table, keys in (("anime_titles", "id"), ("title_stats", "anime_id"), ("title_scores", "anime_id, score"))
)

_SEVEN_COUNTS = f"SELECT table_name, true AS written, row_count FROM ({_COUNTS_DEDUPED}) WHERE table_name <> 'dim_day'"

QUERIES: dict[str, str] = {
    "full_refresh_keep_repeats": _COUNTS_ALL_ROWS,
}

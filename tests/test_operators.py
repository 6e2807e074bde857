"""Operators on small frames built here, including null keys, copies and junk text."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date
from refinery.operators.calendar import DIM_DAY_SCHEMA, date_series, dim_day
from refinery.operators.clean import map_values, normalize_missing, project_columns, rename_columns
from refinery.operators.dedupe import drop_repeated, keep_first, keep_last
from refinery.operators.joins import join_fanout, join_with_precedence, key_presence
from refinery.operators.quality import histogram_checks
from refinery.operators.reshape import backfill, pivot_mean
from refinery.spec import CleanSpec, clean_table

D = dt.date


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows(df):
    """The frame's rows as tuples in a fixed order, nulls allowed."""
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def test_rename_swaps_and_ignores_unknown(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id long, status string, rating string")
    out = rename_columns(df, {"status": "rating", "rating": "status", "nosuch": "x"})
    assert out.columns == ["id", "rating", "status"]
    assert out.first() == (1, "a", "b")


def test_rename_refuses_duplicate_names(spark):
    df = spark.createDataFrame([(1, "a")], "id long, title string")
    with pytest.raises(ValueError):
        rename_columns(df, {"title": "id"})


def test_map_values_is_exact(spark):
    df = spark.createDataFrame([(x,) for x in ["t", "f", "T", " t", "f ", "yes", "", None]], "airing string")
    out = map_values(df, {"airing": {"t": True, "f": False}})
    assert [r[0] for r in out.collect()] == [True, False, None, None, None, None, None, None]


def test_missing_tokens_are_exact_and_idempotent(spark):
    values = ["NA", " NA", "Null", "null", "None", "NONE", "na", "", "x", None]
    df = spark.createDataFrame([(v, float("nan") if i == 0 else 1.5) for i, v in enumerate(values)], "t string, s double")
    once = normalize_missing(df)
    assert [r.t for r in once.collect()] == [None, " NA", "Null", None, None, "NONE", "na", None, "x", None]
    assert once.first().s is None
    assert rows(normalize_missing(once)) == rows(once)


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Tokyo"])
def test_iso_dates_ignore_time_offset_and_zone(spark, zone):
    texts = {
        "2022-06-27T23:30:00-05:00": D(2022, 6, 27),
        "2022-06-26 09:30:00": D(2022, 6, 26),
        "2022-06-26": D(2022, 6, 26),
        "2020-04-03T00:00:00+00:00": D(2020, 4, 3),
        "2022-07-14T13:37:50Z": D(2022, 7, 14),
        "2019-02-30T00:00:00+00:00": None,
        "30/04/2011": None,
        "Apr 2009": None,
        "TBA": None,
        "NA": None,
        "2022-06-26 09:30": None,
    }
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(k,) for k in texts], "t string")
        got = {r.t: r.d for r in df.select("t", iso_date(F.col("t")).alias("d")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == texts


def _cells(spark):
    data = [
        (1, 1, 10, "f1", 2), (1, 1, 11, "f1", 5), (1, 1, 12, "f2", 1),
        (None, 3, 7, "f1", 3), (None, 3, 8, "f2", 9),
        (2, None, 4, "f1", 4), (2, None, 4, "f1", 4),
        (3, 5, 1, "f3", 1),
    ]
    return spark.createDataFrame(data, "anime_id long, score long, votes long, src_file string, src_line long")


def test_keep_last_first_and_drop_repeated(spark):
    cells = _cells(spark)
    keys, order = ["anime_id", "score"], ["src_file", "src_line"]
    assert rows(keep_last(cells, keys, order)) == rows(spark.createDataFrame(
        [(1, 1, 12, "f2", 1), (None, 3, 8, "f2", 9), (2, None, 4, "f1", 4), (3, 5, 1, "f3", 1)], cells.schema))
    assert rows(keep_first(cells, keys, order)) == rows(spark.createDataFrame(
        [(1, 1, 10, "f1", 2), (None, 3, 7, "f1", 3), (2, None, 4, "f1", 4), (3, 5, 1, "f3", 1)], cells.schema))
    assert rows(drop_repeated(cells, keys)) == [(3, 5, 1, "f3", 1)]


def test_keep_last_does_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    data = [(rng.choice([1, 2, None]), rng.randint(0, 3), f"f{rng.randint(0, 2)}", rng.randint(1, 50)) for _ in range(400)]
    df = spark.createDataFrame(data, "k long, v long, src_file string, src_line long")
    base = rows(keep_last(df, ["k"], ["src_file", "src_line"]))
    for n in (1, 3, 11):
        shuffled = df.repartition(n, F.rand(n))
        assert rows(keep_last(shuffled, ["k"], ["src_file", "src_line"])) == base


def test_pivot_mean_leaves_gaps_and_keeps_unlisted_rows(spark):
    data = [(1, 1, 2.0), (1, 1, 4.0), (1, 2, float("nan")), (2, 11, 5.0), (None, 1, 1.0), (3, None, 1.0), (4, 3, None)]
    df = spark.createDataFrame(data, "anime_id long, score long, p double")
    out = {r.anime_id: tuple(r)[1:] for r in pivot_mean(df, "anime_id", "score", "p", [1, 2, 3]).collect()}
    assert out == {1: (3.0, None, None), 2: (None, None, None)}


def _brute_backfill(data, keyed):
    out = {}
    groups = {}
    for row in data:
        groups.setdefault(row[0] if keyed else 0, []).append(row)
    for items in groups.values():
        items = sorted(items, key=lambda r: (r[1], r[2]))
        for i, r in enumerate(items):
            value = r[3]
            if value is None:
                later = [x[3] for x in items[i + 1:] if x[3] is not None and (x[1], x[2]) > (r[1], r[2])]
                value = later[0] if later else None
            out[(r[0], r[1], r[2])] = value
    return out


@pytest.mark.parametrize("keyed", [True, False])
def test_backfill_matches_brute_force_across_segments(spark, keyed):
    rng = random.Random(11 if keyed else 12)
    data = []
    positions = rng.sample([(f"f{f}", line) for f in range(3) for line in range(1, 120)], 300)
    for src_file, src_line in positions:
        row = (rng.choice([1, 2, None]), src_file, src_line, rng.choice([None, None, 1.0, 2.0, 3.0]))
        data.append(row)
        if rng.random() < 0.1:
            data.append(row)  # an exact copy, as a repeated delivery would give
    df = spark.createDataFrame(data, "k long, src_file string, src_line long, p double")
    expected = _brute_backfill(data, keyed)
    keys = ["k"] if keyed else []
    filled = backfill(df, "p", ["src_file", "src_line"], keys=keys, segment_rows=4)
    got = [((r.k, r.src_file, r.src_line), r.p) for r in filled.collect()]
    assert len(got) == len(data)
    for key, value in got:
        want = expected[key] if keyed else _brute_backfill([(0, *d[1:]) for d in data], False)[(0, *key[1:])]
        assert value == want, key


def test_join_with_precedence_keeps_first_inputs_columns(spark):
    a = spark.createDataFrame([(1, "a", D(2022, 1, 1)), (2, "b", D(2022, 1, 2))], "id long, name string, load_date date")
    b = spark.createDataFrame([(1, 5, D(2023, 1, 1)), (3, 6, D(2023, 1, 1))], "id long, total long, load_date date")
    out = join_with_precedence([a, b], ["id"])
    assert out.columns == ["id", "name", "load_date", "total"]
    assert rows(out) == [(1, "a", D(2022, 1, 1), 5)]


def test_presence_and_fanout(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    b = spark.createDataFrame([(1,), (3,), (1,), (1,)], "id long")
    presence = {r.id: (r.a, r.b) for r in key_presence({"a": a, "b": b}, "id").collect()}
    assert presence == {1: (True, True), 2: (True, False), 3: (False, True)}
    fan = join_fanout({"a_rows": (a, "id"), "b_rows": (b, "id")}, "id").collect()
    assert [tuple(r) for r in fan] == [(1, 2, 3, 6)]


def test_histogram_checks_threshold_is_exact(spark):
    data = [(1, "f", "d", 1, 1, 49.75, 1), (1, "f", "d", 2, 1, 49.75, 2), (1, "f", "d", 2, 1, 49.75, 2),
            (2, "f", "d", 1, 1, 50.0, 3), (2, "f", "d", 1, 1, 50.0, 4), (2, "f", "d", 11, 1, None, 5)]
    df = spark.createDataFrame(data, "a long, f string, d string, s long, v long, p double, line long")
    out = {r.a: r for r in histogram_checks(df, ["a", "f", "d"], "s", "v", "p", ["line"], range(1, 11)).collect()}
    assert (out[1].buckets, out[1].repeated_buckets, out[1].unlisted_rows, out[1].pct_sum, out[1].ok) == (2, 0, 0, 99.5, True)
    assert (out[2].buckets, out[2].repeated_buckets, out[2].unlisted_rows, out[2].votes_sum, out[2].ok) == (1, 1, 1, 3, False)


def test_calendar_matches_python_on_every_day(spark):
    got = dim_day(spark).collect()
    assert len(got) == 29222
    sentinel = [r for r in got if r.day_key == 1]
    assert sentinel[0]._date == D(1000, 12, 31) and all(v is None for v in tuple(sentinel[0])[2:])
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    for r in got:
        if r.day_key == 1:
            continue
        d = r._date
        assert r.day_key == 2 + (d - D(1970, 1, 1)).days
        q = (d.month - 1) // 3 + 1
        q_start = D(d.year, 3 * q - 2, 1)
        next_month = D(d.year + (d.month == 12), d.month % 12 + 1, 1)
        last = next_month - dt.timedelta(days=1)
        assert (r.day_of_month, r.month_num, r.quarter, r._year) == (d.day, d.month, q, d.year)
        assert r.day_of_week == names[d.weekday()].ljust(9) and r.month_name == d.strftime("%B").ljust(9)
        assert r.day_of_year == d.timetuple().tm_yday and r.week_of_year == d.isocalendar()[1]
        assert r.day_of_quarter == (d - q_start).days + 1
        assert r.month_start_day == names[d.replace(day=1).weekday()].ljust(9)
        assert r.month_end_day == names[last.weekday()].ljust(9) and r.last_day_of_month == last.day
        assert r.total_days_in_year == D(d.year, 12, 31).timetuple().tm_yday


def test_calendar_spot_checks(spark):
    by_key = {r.day_key: r for r in dim_day(spark).filter(F.col("day_key").isin(2, 11018, 18630, 19172, 20089, 29222)).collect()}
    assert by_key[18630]._date == D(2021, 1, 1) and by_key[18630].week_of_year == 53
    assert by_key[20089]._date == D(2024, 12, 30) and by_key[20089].week_of_year == 1
    assert by_key[19172].day_of_quarter == 88 and by_key[11018].last_day_of_month == 29
    assert by_key[29222]._date == D(2050, 1, 1) and by_key[29222].week_of_year == 52
    assert dim_day(spark).schema.simpleString() == DIM_DAY_SCHEMA.simpleString()


def test_custom_range_starting_mid_quarter(spark):
    cal = {r._date: r for r in dim_day(spark, D(2023, 11, 15), D(2025, 3, 10)).collect()}
    assert len(cal) == 483
    assert cal[D(2023, 11, 15)].day_key == 2 and cal[D(2023, 11, 15)].day_of_quarter == 46
    assert date_series(spark, D(2020, 1, 2), D(2020, 1, 1)).count() == 0


def test_clean_spec_rejects_unknown_keys_before_reading():
    with pytest.raises(ValueError, match="dupe_index"):
        CleanSpec.from_mapping("t", {"dupe_index": ["id"]})


def test_clean_table_runs_steps_in_order_and_is_idempotent(spark):
    data = [(1, "t", "2022-06-01 10:00:00", "a", 1), (1, "f", "2022-06-02", "b", 1), (2, "x", "bad", "a", 2)]
    df = spark.createDataFrame(data, "id long, airing string, load_date string, src_file string, src_line long")
    spec = {"rename": {"id": "anime_id"}, "values": {"airing": {"t": True, "f": False}},
            "datecols": ["load_date"], "dupe-index": ["anime_id"]}
    once = clean_table(df, spec)
    assert once.columns == ["anime_id", "airing", "load_date"]
    assert rows(once) == [(1, False, D(2022, 6, 2)), (2, None, None)]
    assert rows(clean_table(once, {"rename": {"id": "anime_id"}, "datecols": ["load_date"], "dupe-index": ["anime_id"]}, order=())) == rows(once)
    with pytest.raises(ValueError, match="delivery order"):
        clean_table(once, {"dupe-index": ["anime_id"]})
    every_row = clean_table(df, spec, dedupe=False)
    assert every_row.count() == 3


def test_project_columns_names_the_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    with pytest.raises(ValueError, match="nosuch"):
        project_columns(df, ["b", "nosuch"])
    assert project_columns(df, ["b", "a"]).columns == ["b", "a"]

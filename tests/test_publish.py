"""Readers of published tables while refreshes end, fail and stop. All rows are made up."""

import pytest

from refinery.catalog.tables import describe_columns
from refinery.plans.publish import Publication
from refinery.plans.refresh import published_tables
from refinery.session import fresh_dir, unique_name
from refinery.sources.extracts import SCORES_SCHEMA, STATS_SCHEMA, TITLES_SCHEMA


def extracts(spark, ids):
    day = "2022-06-26 09:30:00"
    titles = [(i, f"Title {i}", "Finished Airing", None, 7.5, 1, "f", None, None, day, "a.csv", i) for i in ids]
    stats = [(i, 1, 1, 1, 1, 1, 5, day, "a.csv", i) for i in ids]
    scores = [(i, 7, 10, 100.0, day, "a.csv", i) for i in ids]
    return {
        "anime_titles": spark.createDataFrame(titles, TITLES_SCHEMA),
        "title_stats": spark.createDataFrame(stats, STATS_SCHEMA),
        "title_scores": spark.createDataFrame(scores, SCORES_SCHEMA),
    }


def test_readers_see_whole_old_or_new_tables(spark):
    place = Publication(fresh_dir(spark, "warehouse"), unique_name("anime"), unique_name("public"))
    names = published_tables(place.schema, place.calendar_schema)

    def counts():
        return {spark.table(name).count() for table, name in names.items() if table != "dim_day"}

    def sets():
        return {d.name for d in spark.catalog.listDatabases(f"{place.schema}_set_*")}

    place.refresh(spark, extracts(spark, [1, 2]))
    (first,) = sets()
    begun_early = spark.table(names["all_anime"])
    assert counts() == {2} and spark.table(names["dim_day"]).count() == 29222
    assert "anime_id" in describe_columns(spark, names["all_anime"])
    assert spark.catalog.getTable(names["all_anime"]).description

    stopped = place.prepare(spark, extracts(spark, [1, 2, 3]))
    assert counts() == {2}

    broken = extracts(spark, [4]) | {"title_stats": spark.range(3)}
    with pytest.raises(Exception):
        place.refresh(spark, broken)
    assert counts() == {2} and first in sets() and stopped not in sets()

    place.refresh(spark, extracts(spark, [1, 2, 3, 4]))
    assert counts() == {4} and begun_early.count() == 2 and len(sets()) == 2
    # A publication that breaks off half-way can be repeated.
    again = place.prepare(spark, extracts(spark, [5]))
    place.publish(spark, again)
    place.publish(spark, again)
    assert counts() == {1} and len(sets()) == 2

"""Delivered CSV parsing, and the whole job on a small hand-made delivery.

All file contents here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from refinery.plans.catalogue import SPEC_PATH, build_tables, load_catalogue
from refinery.plans.delivered_csv import MissingSourceError, csv_extracts

D = dt.date


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


# A small delivery of the three kinds, made up for the test: titles with a repeated key, quoting,
# a missing token, an unmapped flag, a long row and a short row; stats missing one title and
# holding an orphan; a sparse histogram with a repeated cell, an all-missing cell, an unlisted
# score and a missing key.
TITLES = '''id,title,status,rating,score,favorites,airing,aired_from,aired_to,load_date
1,Old Title,Currently Airing,G - All Ages,8.1,10,t,2020-04-03T00:00:00+00:00,,2022-06-25 08:00:00
2,"Comma, ""Quoted""",Finished Airing,PG - Children,7.5,4,f,1998-04-03T00:00:00+00:00,1999-04-24T00:00:00+00:00,2022-06-26 23:59:59
3,No Votes,Not yet aired,NA,,0,x,,,2022-06-26 10:00:00
9,Too,Many,Fields,1.0,1,t,,,2022-06-26 10:00:00,extra
1,New Title,Finished Airing,G - All Ages,8.2,12,f,2020-04-03T00:00:00+00:00,2020-06-26T00:00:00+00:00,2022-06-26 09:30:00
4,Short Row,Finished Airing
'''
STATS = """anime_id,watching,completed,on_hold,dropped,plan_to_watch,total,load_date
1,20,200,5,5,20,250,2022-06-28 01:00:00
2,1,40,2,3,4,50,2022-06-28 01:00:00
3,0,0,0,0,7,7,2022-06-28 01:00:00
5,1,1,1,1,1,5,2022-06-28 01:00:00
"""
SCORES = "anime_id,score,votes,percentage,load_date\n" + "".join(
    f"1,{k},{v},{p},2022-06-29 02:00:00\n"
    for k, v, p in [(1, 2, 1.0), (2, 4, 2.0), (3, 6, 3.0), (4, 8, 4.0), (5, 10, 5.0), (6, 10, 5.0),
                    (7, 20, 10.0), (8, 40, 20.0), (9, 60, 30.0), (10, 40, 20.0)]
) + """2,7,10,25.0,2022-06-29 02:00:00
2,8,20,50.0,2022-06-29 02:00:00
2,8,30,75.0,2022-06-29 02:00:00
3,5,,,2022-06-29 02:00:00
4,11,1,100.0,2022-06-29 02:00:00
,5,9,100.0,2022-06-29 02:00:00
"""


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    return {
        "titles": write(str(root / "titles"), "all_anime.csv", TITLES),
        "stats": write(str(root / "stats"), "anime_stats.csv", STATS),
        "scores": write(str(root / "scores"), "anime_scores.csv", SCORES),
    }


@pytest.mark.parametrize("dedupe", [True, False])
def test_whole_job_on_a_small_delivery(spark, delivered, dedupe):
    tables = build_tables(csv_extracts(spark, delivered), load_catalogue(), dedupe=dedupe)
    titles = tables["all_anime"].collect()
    ids = sorted(r.anime_id for r in titles)
    by_id = {r.anime_id: r for r in titles}
    assert ids == ([1, 2, 3, 4] if dedupe else [1, 1, 2, 3, 4])
    assert by_id[2].anime_title == 'Comma, "Quoted"'
    assert (by_id[3].rating, by_id[3].score, by_id[3].airing) == (None, None, None)
    if dedupe:
        assert by_id[1].anime_title == "New Title" and by_id[1].aired_to == D(2020, 6, 26)
    assert tables["stats"].count() == 4
    assert tables["scores"].count() == (15 if dedupe else 16)

    votes = {r.anime_id: r for r in tables["anime_votes_raw"].collect()}
    pct = {r.anime_id: r for r in tables["anime_votes_pct"].collect()}
    assert sorted(votes) == [1, 2, 4] and sorted(pct) == [1, 2, 4]
    assert all(votes[4][str(k)] is None for k in range(1, 11))
    assert votes[2]["1"] is None and votes[2]["7"] == 10.0
    assert (votes[2]["8"], pct[2]["8"]) == ((30.0, 75.0) if dedupe else (25.0, 62.5))
    assert {r.load_date for r in votes.values()} == {D(2022, 6, 27)}

    wide = tables["anime_stats_and_scores_raw"].collect()
    assert sorted(r.anime_id for r in wide) == ([1, 2] if dedupe else [1, 1, 2])
    assert len(tables["anime_stats_and_scores_raw"].columns) == 26
    dates = sorted((r.anime_title, r.load_date) for r in wide)
    if dedupe:
        assert dates == [('Comma, "Quoted"', D(2022, 6, 26)), ("New Title", D(2022, 6, 26))]
    else:
        assert (("Old Title", D(2022, 6, 25)) in dates) and len(dates) == 3


def test_missing_source_fails_naming_it(spark, delivered, tmp_path):
    sources = dict(delivered, stats=str(tmp_path / "nowhere"))
    with pytest.raises(MissingSourceError, match="stats"):
        csv_extracts(spark, sources)


def test_unknown_and_missing_spec_keys_fail():
    text = SPEC_PATH.read_text()
    for broken in (text + "\nraw-data: x\n", text.replace("wide_votes:", "wide_vote:"), text.replace("  titles: all_anime\n", "")):
        with pytest.raises(ValueError, match="unknown keys|names no"):
            load_catalogue(broken)

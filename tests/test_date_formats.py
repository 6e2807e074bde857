import datetime as dt

from refinery.operators.date_formats import detect_date_formats, read_detected_dates

SCHEMA = "file string, day string, `other.day` string"
# Made-up deliveries, each with its own way of writing dates.
ROWS = [
    ("first", "25/06/2020", "2020-02-29"),
    ("first", "05/06/2020", "2019-02-29"),
    ("first", "5/6/2020", None),
    ("second", "05/06/2020", "NA"),
    ("second", "05/06/2020", ""),
    ("third", "12/31/2020", "soon"),
    ("third", "31/12/2020", "2020-01-01\n"),
    ("third", "01/02/2020", "2020-01-01 10:00:00"),
    (None, "12/31/2020", None),
]


def test_most_votes_decide_and_ties_stay_open(spark):
    found = detect_date_formats(spark.createDataFrame(ROWS, SCHEMA), "file", ["day", "other.day"])
    day = dt.date
    assert {tuple(row) for row in found.collect()} == {
        ("first", "day", 3, "DD/MM/YYYY", 2, day(2020, 6, 5), day(2020, 6, 25)),
        ("first", "other.day", 2, "YYYY-MM-DD", 1, day(2020, 2, 29), day(2020, 2, 29)),
        ("second", "day", 2, None, None, None, None),
        ("second", "other.day", 0, None, None, None, None),
        ("third", "day", 3, None, None, None, None),
        ("third", "other.day", 3, None, None, None, None),
        (None, "day", 1, "MM/DD/YYYY", 1, day(2020, 12, 31), day(2020, 12, 31)),
        (None, "other.day", 0, None, None, None, None),
    }


def test_columns_are_read_in_the_format_of_their_delivery(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    read = read_detected_dates(rows, "file", detect_date_formats(rows, "file", ["day", "other.day"]))
    assert read.columns == rows.columns
    got = sorted((row for row in map(tuple, read.collect()) if row[1] or row[2]), key=str)
    assert got == [
        ("first", dt.date(2020, 6, 25), dt.date(2020, 2, 29)),
        ("first", dt.date(2020, 6, 5), None),
        (None, dt.date(2020, 12, 31), None),
    ]
    assert read.count() == len(ROWS)


def test_an_empty_table_has_no_formats(spark):
    assert detect_date_formats(spark.createDataFrame([], SCHEMA), "file", ["day"]).collect() == []

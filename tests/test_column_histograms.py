from bisect import bisect_left, bisect_right

import pytest

from refinery.catalog.tables import analyze_columns, column_histograms, ensure_schema, replace_table
from refinery.session import fresh_dir, unique_name


@pytest.fixture(scope="module")
def schema(spark):
    name = unique_name("spread")
    ensure_schema(spark, name, fresh_dir(spark, "spread"))
    return name


def test_bins_match_exact_quantiles(spark, schema):
    table = f"{schema}.uneven"
    rows = spark.range(5000).selectExpr(
        "id * id AS square", "if(id % 3 = 0, null, ln(id + 1)) AS curve", "if(id < 4000, 7, id) AS frequent",
        "date_add(date'1969-01-01', cast(id % 900 AS int)) AS day", "cast(null AS long) AS nothing", "'x' AS text",
    )
    replace_table(rows, table)
    analyze_columns(spark, [table], histogram_bins=20)
    found = column_histograms(spark, [table]).collect()
    assert {row.column_name for row in found} == {"square", "curve", "frequent", "day"}
    for column, number in {"square": "square", "curve": "curve", "frequent": "frequent", "day": "unix_date(day)"}.items():
        values = sorted(float(r[0]) for r in rows.where(f"{column} IS NOT NULL").selectExpr(number).collect())
        bins = sorted((row.bin, row.low, row.high) for row in found if row.column_name == column)
        assert [row[0] for row in bins] == list(range(1, 21))
        assert bins[0][1] == values[0] and [b[1] for b in bins[1:]] == [b[2] for b in bins[:-1]]
        for number_, _, high in bins:
            first, last, wanted = bisect_left(values, high) + 1, bisect_right(values, high), len(values) * number_ / 20
            assert first <= last and first - len(values) / 100 <= wanted <= last + len(values) / 100


def test_histograms_change_the_join_order_for_uneven_values(spark, schema):
    """Nearly all events are small, so few sales drop out with the others; most drop out with unlisted shops."""
    tables = {name: f"{schema}.{name}" for name in ("sales", "events", "shops")}
    replace_table(spark.range(20_000).selectExpr("id AS sale", "id % 1000 AS event", "id % 500 AS shop"), tables["sales"])
    replace_table(spark.range(1000).selectExpr("id AS event", "if(id < 990, id % 10, id * 1000) AS size"), tables["events"])
    replace_table(spark.range(100).withColumnRenamed("id", "shop"), tables["shops"])
    query = (
        f"SELECT * FROM {tables['sales']} JOIN {tables['events']} USING (event) JOIN {tables['shops']} USING (shop) "
        "WHERE size < 20"
    )
    settings = {"spark.sql.cbo.enabled": "true", "spark.sql.cbo.joinReorder.enabled": "true"}

    def joined_first(bins):
        analyze_columns(spark, list(tables.values()), histogram_bins=bins)
        plan = spark.sql(query)._jdf.queryExecution().optimizedPlan().toString()
        depth = {name: line.index("Relation") for line in plan.splitlines() for name in tables if f".{name}[" in line}
        return max(("events", "shops"), key=depth.get)

    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert [joined_first(None), joined_first(20)] == ["events", "shops"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

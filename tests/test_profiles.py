"""Histogram profiles: every title is at its nearest centre, and centres are their groups' means."""

import math

from refinery.operators.profiles import histogram_profiles


def test_profiles_are_nearest_means(spark):
    shapes = [(90.0, 5.0), (80.0, 15.0), (5.0, 95.0), (10.0, 88.0), (50.0, 50.0), (None, 100.0)]
    table = spark.createDataFrame([(i, *shape) for i, shape in enumerate(shapes)], "id long, `1` double, `2` double")
    found = {row.id: row for row in histogram_profiles(table, [1, 2], "id", groups=3).collect()}
    assert len(found) == len(shapes)
    points = {i: (a or 0.0, b) for i, (a, b) in enumerate(shapes)}
    centres = {row.profile: row.centre for row in found.values()}
    assert len(centres) == 3
    for profile, centre in centres.items():
        members = [points[i] for i, row in found.items() if row.profile == profile]
        for place in range(2):
            assert math.isclose(centre[place], sum(m[place] for m in members) / len(members), abs_tol=0.1)
    for i, row in found.items():
        assert math.isclose(row.distance, math.dist(points[i], row.centre), abs_tol=1e-9)
        assert row.distance <= min(math.dist(points[i], c) for c in centres.values()) + 0.1


def test_fewer_shapes_than_groups_and_no_rows(spark):
    table = spark.createDataFrame([(1, 100.0), (2, 100.0)], "id long, `1` double")
    assert {row.distance for row in histogram_profiles(table, [1], "id").collect()} == {0.0}
    assert histogram_profiles(table.limit(0), [1], "id").count() == 0

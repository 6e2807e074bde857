import random

import pytest

from refinery.operators.score_prediction import predict_scores

SCHEMA = "id long, score double, held_out boolean, `1` double, `2` double, `3` double, fans long, kind string"


def predicted(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    found = predict_scores(df, "score", "held_out", (1, 2, 3), ["fans"], ["kind"])
    assert found.columns == [*df.columns, "predicted_score"]
    return {row.id: row.predicted_score for row in found.collect()}


def made_rows(held_out_shift=0.0):
    """Made-up titles whose score is the mean of their votes, half a point more for one kind."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        votes = [float(rng.randrange(1, 400)) for _ in range(3)]
        mean = sum(v * k for k, v in enumerate(votes, 1)) / sum(votes)
        kind, held_out = rng.choice(["Film", " film", "series", None]), i % 5 == 0
        score = mean + 0.5 * (kind in ("Film", " film")) + held_out_shift * held_out
        rows.append((i, score, held_out, *votes, rng.randrange(1000), kind))
    return [*rows, (900, None, False, None, None, None, None, None), (901, float("nan"), False, 0.0, None, 9.0, -1, "new")]


def test_predictions_follow_votes_and_attributes_of_teaching_rows(spark):
    rows = made_rows()
    found = predicted(spark, rows)
    assert len(found) == len(rows) and all(1 <= value <= 3 for value in found.values())
    assert max(abs(found[row[0]] - min(row[1], 3)) for row in rows if row[2]) < 0.1
    shifted = predicted(spark, made_rows(held_out_shift=-1.0))
    assert shifted == pytest.approx(found, abs=1e-9)


def test_without_teaching_rows_the_middle_is_predicted(spark):
    assert predicted(spark, [(1, None, False, 1.0, None, None, 1, "x"), (2, 1.0, True, 1.0, None, None, 1, "x")]) == {1: 2, 2: 2}
    assert predicted(spark, []) == {}


def test_one_teaching_row_is_enough(spark):
    found = predicted(spark, [(1, 1.5, False, 1.0, None, None, 1, "x"), (2, None, False, None, None, None, None, None)])
    assert found == pytest.approx({1: 1.5, 2: 1.5})

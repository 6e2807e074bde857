"""Predict scores from votes, audience counts and attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.names import qcol
from refinery.session import staged

#: Votes at the typical score that every histogram gets, so that a few votes alone don't decide.
PRIOR_VOTES = 5
#: Places for attribute values. Their number bounds the model, however many values there are.
ATTRIBUTE_PLACES = 128


def predict_scores(
    df: DataFrame, score: str, held_out: str, labels: Sequence[int], counts: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """``df`` with ``predicted_score``, between the least and the greatest of ``labels`` and never null.

    Rows that have a score and are not ``held_out`` teach a linear model. It sees the mean of each row's
    votes (one column for each label), the logarithms of its votes and ``counts``, which of them are
    missing, and its ``attributes`` regardless of case and outer blanks. A row without votes starts from the
    mean score of the teaching rows. Without any teaching row every prediction is the middle of the labels.
    """
    rows = staged(df, "scored-rows")
    teaching = F.col(score).isNotNull() & ~F.isnan(score) & ~F.col(held_out)
    low, high = min(labels), max(labels)
    typical = rows.where(teaching).agg(F.avg(score)).first()[0]
    if typical is None:
        return rows.withColumn("predicted_score", F.lit((low + high) / 2))

    votes = {label: F.greatest(F.coalesce(qcol(str(label)).cast("double"), F.lit(0.0)), F.lit(0.0)) for label in labels}
    total = sum(votes.values(), F.lit(0.0))
    weighted = sum((number * label for label, number in votes.items()), F.lit(0.0))
    features = {
        "vote_mean": (weighted + PRIOR_VOTES * typical) / (total + PRIOR_VOTES),
        "votes": F.log1p(total),
        "no_votes": (total == 0).cast("double"),
    }
    for name in counts:
        known = F.greatest(qcol(name).cast("double"), F.lit(0.0))
        features |= {name: F.log1p(F.coalesce(known, F.lit(0.0))), f"no_{name}": qcol(name).isNull().cast("double")}
    words = [F.lower(F.trim(qcol(name))).alias(name) for name in attributes]
    row = F.struct(*[qcol(c) for c in rows.columns]).alias("row")
    inputs = rows.select(row, qcol(score).cast("double").alias("label"), teaching.alias("teaching"),
                         F.struct(*[c.alias(n) for n, c in features.items()], *words).alias("seen"))
    inputs = inputs.select("row", "label", "teaching", *[F.col("seen")[n].alias(f"seen_{n}") for n in [*features, *attributes]])
    model = Pipeline(stages=[
        FeatureHasher(inputCols=[f"seen_{n}" for n in attributes], outputCol="places", numFeatures=ATTRIBUTE_PLACES),
        VectorAssembler(inputCols=[*[f"seen_{n}" for n in features], "places"], outputCol="features"),
        LinearRegression(regParam=0.001, solver="normal"),
    ]).fit(inputs.where("teaching"))
    within = F.greatest(F.least(F.col("prediction"), F.lit(float(high))), F.lit(float(low)))
    return model.transform(inputs).select("row.*", within.alias("predicted_score"))

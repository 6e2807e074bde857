import math

import numpy as np
import pytest

from refinery.llm.whitening import leading_eigenpairs, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def plain_whitening(rows, components=8):
    """Result columns by vec_id and component, from the whole covariance and numpy's eigenvectors."""
    kept = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in kept)
    x = [[math.floor(1024 * c) + 100000 for c in [*v, *[0.0] * (width - len(v))]] for _, v in kept]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = (np.array(x, object) * n - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    white = centred @ axes / np.sqrt(values)
    deviations = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    share = values / (centred**2).sum(axis=1).mean()
    return {
        (i, k + 1): (n, deviation, white[row, k], share[k])
        for row, ((i, _), deviation) in enumerate(zip(kept, deviations))
        for k in range(len(values))
    }


def assert_whitened(found, expected):
    rows = {(row.vec_id, row.component): row for row in found}
    assert len(rows) == len(found) and set(rows) == set(expected)
    signs = {}
    for key, (n, deviation, white, share) in expected.items():
        row = rows[key]
        assert (row.n, row.deviation) == (n, deviation)
        assert row.explained == pytest.approx(share, rel=1e-9)
        assert 0 <= row.identity_error < 1e-10
        if abs(white) > 1e-3:
            sign = signs.setdefault(key[1], np.sign(white * row.whitened))
            assert row.whitened * sign == pytest.approx(white, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitening_equals_numpy_on_tables(spark, data_root, folder):
    vectors = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    rows = [(row.vec_id, row.embedding) for row in vectors.collect()]
    assert_whitened(whitened_embeddings(vectors).collect(), plain_whitening(rows))


def test_odd_vectors_and_clashing_names(spark):
    # Made up for the test: missing and endless entries, a short vector, repeats, three dimensions.
    odd = [(None, [1.0, None, 2.0]), (6, None), (7, [math.nan, 1.0, 1.0]), (8, [math.inf, 1.0, 1.0]), (9, [3.0, -1.0])]
    rows = odd + [(10 + i, [math.sin(i), math.cos(3 * i) / 2, i % 5 / 9]) for i in range(40)] + [(60, [0.1, 0.2, 0.3])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS x", "3 AS component", "4 AS n")
    assert_whitened(whitened_embeddings(vectors).collect(), plain_whitening(rows))


def test_tables_without_variance_give_no_rows(spark):
    equal = spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25])], SCHEMA)
    assert whitened_embeddings(equal).collect() == []
    assert whitened_embeddings(equal.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [i / 4, i / 4]) for i in range(5)], SCHEMA)
    assert {row.component for row in whitened_embeddings(line).collect()} == {1}


@pytest.mark.parametrize("spectrum", [[3, 3, 3, 2, 1, 0, 0, 0, 0, 0], 1 + np.arange(120) / 1e4, 0.5 ** np.arange(40)])
def test_eigenpairs_reach_double_precision(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))
    matrix = turn * np.array(spectrum, float) @ turn.T
    values, axes = leading_eigenpairs(lambda columns: matrix @ columns, len(matrix), 4)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:4], rel=1e-13)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * values[0]

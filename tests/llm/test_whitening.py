from __future__ import annotations

import numpy as np
import pytest

from tickgate.llm.whitening import OFFSET, SCALE, principal_directions, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def table(spark, vectors):
    rows = [(key, vector if vector is None else [None if x is None else float(x) for x in vector], "x", "y") for key, vector in vectors]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (6, 6), (9, 3), (40, 40)])
def test_directions_are_those_of_a_plain_eigendecomposition(size, rank):
    rnd = np.random.default_rng(size)
    half = rnd.normal(size=(size, rank)) * np.geomspace(1, 1000, rank)
    scatter = half @ half.T
    directions, values = principal_directions(scatter, 8)
    assert len(values) == min(rank, 8)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][: len(values)], rtol=1e-10)
    assert np.allclose(scatter @ directions, directions * values, atol=1e-9 * values[0])


def test_whitened_vectors_are_uncorrelated_and_exact(spark):
    rnd = np.random.default_rng(3)
    vectors = (rnd.normal(size=(300, 12)) * np.geomspace(0.01, 1, 12)).astype(np.float32)
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, []), (906, [3e38] * 12)]
    kept = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8])]
    found = whiten(table(spark, kept + odd)).toPandas()
    points = np.floor(np.array([vector for _, vector in kept], dtype=float) * SCALE).astype(int) + OFFSET
    assert len(found) == 8 * len(kept) and set(found["n"]) == {len(kept)}
    apart = [sum((len(kept) * int(x) - int(total)) ** 2 for x, total in zip(point, points.sum(0), strict=True)) for point in points]
    assert sorted(found.loc[found["component"] == 1, "deviation"]) == sorted(apart)
    covariance = np.cov(points.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    for component, rows in found.groupby("component"):
        assert rows["explained"].iloc[0] == pytest.approx(values[component - 1] / np.trace(covariance))
        assert rows["whitened"].mean() == pytest.approx(0, abs=1e-9)
        assert rows["whitened"].var(ddof=0) == pytest.approx(1)
    assert found["identity_error"].max() < 1e-9


def test_vectors_that_do_not_vary(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, None)])).collect() == []
    assert whiten(table(spark, [(1, [1, 2]), (2, [1, 2])])).collect() == []
    line = whiten(table(spark, [(1, [1, 2]), (2, [2, 4]), (3, [3, 6])])).collect()
    assert {row["component"] for row in line} == {1} and len(line) == 3

"""Nearest subscribers against SQL over all pairs, and the recall of the blocks on larger tables."""

import numpy as np

from riskloom.operators.neighbours import nearest_rows
from riskloom.plans import usage
from tests.conftest import assert_frames_match, duck


def _table(spark, x, path):
    spark.createDataFrame([(f"u{i:05d}", [float(v) for v in row]) for i, row in enumerate(x)], "id string, x array<double>").write.parquet(str(path))
    return spark.read.parquet(str(path))


def _check(got, x, k=10):
    """All neighbours are there once, at their true distance; returns the share that is as near as the true ones."""
    n = len(x)
    a, b = got["id"].str[1:].astype(int).to_numpy(), got["neighbour"].str[1:].astype(int).to_numpy()
    assert len(got) == n * min(k, n - 1) and (a != b).all() and not got.duplicated(["id", "neighbour"]).any()
    assert np.allclose(got["distance"], np.sqrt(((x[a] - x[b]) ** 2).sum(1)), rtol=1e-12, atol=0)
    ranked = got.sort_values(["id", "distance", "neighbour"])
    assert (ranked["rank"].to_numpy() == np.tile(np.arange(1, min(k, n - 1) + 1), n)).all()
    true = np.array([np.sort(np.delete(np.sqrt(((x - row) ** 2).sum(1)), i))[min(k, n - 1) - 1] for i, row in enumerate(x)])
    return (got["distance"].to_numpy() <= true[a] * (1 + 1e-9)).mean()


def test_similar_subscribers_match_sql(spark, odd):
    assert_frames_match(usage.similar_subscribers(spark, odd).toPandas(), duck(odd, usage.SIMILAR_SUBSCRIBERS_SQL),
                        ["id", "rank"], rel=1e-7, abs_tol=1e-7)


def test_blocks_find_nine_of_ten(spark, tmp_path):
    random = np.random.default_rng(3)
    x = random.normal(size=(3000, 6)) @ random.normal(size=(6, 40)) + random.normal(size=(3000, 40)) * 0.1
    x[1000:2000] = x[1000]  # a third of the rows are equal
    assert _check(nearest_rows(_table(spark, x, tmp_path / "v"), block=150).toPandas(), x) >= 0.9


def test_small_tables_are_compared_whole(spark, tmp_path):
    random = np.random.default_rng(4)
    for n in (1, 2, 7, 12, 40):
        x = random.integers(0, 3, size=(n, 4)).astype(float)
        got = nearest_rows(_table(spark, x, tmp_path / str(n)), block=5).toPandas()
        assert len(got) == 0 if n == 1 else _check(got, x) >= 0.9
    assert nearest_rows(spark.createDataFrame([], "id string, x array<double>")).count() == 0

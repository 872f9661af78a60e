"""Random forests grown partly over all tasks and partly node by node, on made-up rows."""

from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskloom.ml import forest, stacking
from riskloom.ml.metrics import auc_value
from riskloom.ml.stacking import base_estimators


@pytest.fixture(scope="module")
def rows(spark):
    values = F.array(*[F.rand(i) for i in range(5)], F.lit(0.0))
    table = spark.range(0, 3000, 1, 3).select(F.col("id").cast("string").alias("id"), values.alias("features"), F.rand(9).alias("noise"))
    label = (F.col("features")[0] + F.col("features")[1] + 0.4 * F.col("noise") > 1.2).cast("double")
    return table.select("id", "features", array_to_vector("features").alias("fv"), label.alias("label")).persist()


def fit(rows, depth=12):
    return forest.Forest(featuresCol="fv", labelCol="label", numTrees=7, maxDepth=depth, seed=3).fit(rows)


def leaves(model, rows):
    """For each tree, the share of class 1 that every row gets."""
    bins = forest.binned(rows.select("features").toPandas()["features"], model.bounds)
    return np.stack([t["share"][forest.descend(t, bins)] for t in model.trees])


@pytest.mark.parametrize("depth", [3, 12])
def test_trees_do_not_depend_on_where_they_are_grown(spark, rows, monkeypatch, depth):
    whole = fit(rows, depth)
    monkeypatch.setattr(forest, "NODE_ROWS", 150)  # small: upper levels are split by counts over all tasks
    monkeypatch.setattr(forest, "NODES_TOGETHER", 4)
    parted = fit(rows.repartition(5), depth)
    assert [len(t) for t in whole.trees] == [len(t) for t in parted.trees]
    assert max(len(t) for t in whole.trees) <= 2 ** (depth + 1) - 1
    assert (leaves(whole, rows) == leaves(parted, rows)).all()


def test_no_task_gets_more_rows_than_a_node_may_have(spark, rows, monkeypatch, tmp_path):
    grow = forest.grow

    def watched(cells, weight, *rest):
        assert weight.sum() <= 150
        return grow(cells, weight, *rest)

    monkeypatch.setattr(forest, "NODE_ROWS", 150)
    monkeypatch.setattr(forest, "grow", watched)
    assert len(fit(rows).trees) == 7


def test_trees_of_a_small_table_are_grown_from_the_same_rows(rows, monkeypatch):
    grow = forest.grow

    def watched(cells, weight, *rest):
        assert len(cells) == 3000 and 0 < (weight == 0).sum()  # no copy of the drawn rows for each tree
        return grow(cells, weight, *rest)

    monkeypatch.setattr(forest, "grow", watched)
    assert len(fit(rows).trees) == 7


@pytest.fixture(scope="module")
def cells():
    """Made-up bins of 25 features, and a label that depends on two of them."""
    draw = np.random.default_rng(4)
    bins = draw.integers(0, forest.BINS, (6000, 25))
    label = bins[:, 0] + bins[:, 1] + draw.integers(0, 12, 6000) > 36
    return np.column_stack([bins, label]).astype("u1"), draw.poisson(1, 6000)


def test_trees_do_not_depend_on_which_nodes_are_counted_alone(cells, monkeypatch):
    found = []
    for rows in (1, 700, 10_000):
        monkeypatch.setattr(forest, "ALONE_ROWS", rows)
        nodes = forest.grow(*cells, 3, 0, 1, 8)
        found.append((len(nodes), nodes["share"][forest.descend(nodes, cells[0])].tolist()))
    assert found[0] == found[1] == found[2] and found[0][0] > 50


def test_a_large_node_adds_up_its_rows_less_than_once_for_each_feature(cells, monkeypatch):
    added, bincount = [], np.bincount

    def watched(values, *rest, **named):
        added.append(len(values))
        return bincount(values, *rest, **named)

    monkeypatch.setattr(np, "bincount", watched)
    assert len(forest.grow(*cells, 3, 0, 1, 1)) == 3
    # five features to choose from take three sums, and the shares of the two leaves take two
    assert sum(added) <= 5 * np.count_nonzero(cells[1])


def test_finds_the_rule_and_scores_again_after_loading(rows, tmp_path):
    train, other = rows.where("id % 3 > 0"), rows.where("id % 3 = 0")
    model = PipelineModel([fit(train)])
    assert auc_value(model.transform(other), "prediction") > 0.8
    model.save(f"{tmp_path}/model")
    want = {r.id: r.probability for r in model.transform(other).collect()}
    assert {r.id: r.probability for r in PipelineModel.load(f"{tmp_path}/model").transform(other).collect()} == want


def test_one_class_or_few_rows(rows):
    alike = rows.where("label = 1").limit(3)
    assert {tuple(r.probability) for r in fit(alike).transform(rows).collect()} == {(0.0, 1.0)}


def test_large_forests_of_the_ensemble_are_grown_node_by_node():
    # counts for every node over the whole table took hours for deep trees on a large matrix
    assert [type(e).__name__ for e in base_estimators()] == ["Forest", "GBTClassifier", "Forest", "Forest"]


def test_base_models_are_fitted_at_the_same_time(rows, monkeypatch):
    both = Barrier(2, timeout=20)  # passed only if two fits wait for each other
    monkeypatch.setattr(stacking, "base_estimators", lambda *_: [SimpleNamespace(fit=lambda train: both.wait() * 0 + i) for i in (1, 2)])
    monkeypatch.setattr(stacking, "PipelineModel", list)
    assert len(stacking.fit_bases(rows)) == 2

"""Tests for random forest serialization and scoring."""

import json
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from ratecast.errors import NoModelError
from ratecast.models import forest
from ratecast.models.bundle import Bundle, ModelStore
from ratecast.models.scaler import Scaler
from ratecast.operators.features import numbered_feature_rows


@pytest.mark.parametrize(
    "damage", [{"shares": [0.25]}, {"thresholds": None}, {"features": [[0], [0, 0]]}]
)
def test_load_rejects_forest_with_missing_nodes(spark, tmp_path, damage):
    stump = forest.ForestModel([[0]], [[0.5]], [0.25, 0.75])
    store = ModelStore(spark, str(tmp_path))
    store.save(Bundle("stump", Scaler(("USD_RUB",), (0.0,), (1.0,)), stump))
    assert store.load().model == stump
    # Simulate a corrupted model file.
    entry = json.loads((tmp_path / "00000000.json").read_text())
    (tmp_path / "00000001.json").write_text(
        json.dumps(entry | {"forest": entry["forest"] | damage})
    )
    with pytest.raises(NoModelError):
        store.load(1)


@pytest.mark.parametrize(("depth", "size"), [(1, 0), (1, 1), (5, 1003), (9, 77)])
def test_scores_match_naive_tree_traversal(monkeypatch, depth, size):
    monkeypatch.setattr(forest, "SCORED_BITS", 2**17)
    rng, num_trees = np.random.default_rng(0), 7
    features, thresholds = (
        [rng.integers(4, size=num_trees * 2**level) for level in range(depth)]
        for _ in range(2)
    )
    model = forest.ForestModel(features, thresholds, rng.random(num_trees * 2**depth))
    rows = rng.choice([0, 1, 1.5, 2, 4, np.inf, -np.inf, np.nan], (size, 4))
    node = np.arange(num_trees)
    for level in range(depth):
        node = 2 * node + (
            rows[np.arange(size)[:, None], features[level][node]]
            > thresholds[level][node]
        )
    assert (
        forest._average_leaf_values(model, rows).tolist()
        == model.shares[node].mean(axis=1).tolist()
    )


def test_shared_threshold_is_compared_once_per_row():
    compared_thresholds = []

    class SpyFloat(float):
        def __gt__(self, threshold):
            compared_thresholds.append(threshold)
            return float(self) > threshold

    stumps = forest.ForestModel([[0] * 100], [[0.5] * 100], [0.25, 0.75] * 100)
    assert forest._average_leaf_values(
        stumps, np.array([[SpyFloat(0)], [SpyFloat(1)]], object)
    ).tolist() == [0.25, 0.75]
    assert compared_thresholds == [0.5, 0.5]

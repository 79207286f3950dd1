"""Random forests for binary classification, trained with one Spark aggregation per level across all forests.

Features are binned, and each node's best split is chosen from its per-bin class counts. These histograms are
additive, so each task computes partial counts that are then summed per tree. A row's bootstrap weight is
derived from the hash of its key, so the trained forest is independent of how the input is partitioned.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ratecast.models import examples
from ratecast.models.examples import Block
from ratecast.models.scaler import Scaler
from ratecast.session import cached

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, the edges of the 32 bins are quantiles of a sample of about this size. All rows are binned and counted.
BINS = 32
BIN_SAMPLE_ROWS = 10_000

# Histograms are computed in blocks that fit in the CPU cache. Each task processes at most ``ROWS_PER_TASK`` rows.
HISTOGRAM_BLOCK_ROWS = 131_072
ROWS_PER_TASK = 1_000_000

# Up to this many nodes, one scan per node is faster than sorting the rows by node.
SCANNED_NODES = 4

# Maximum array size in bits per scoring batch: roughly 10,000 rows for 100 small trees.
SCORED_BITS = 2**26

# Sentinel feature index for an unsplit node. All leaves below it inherit its positive-class probability.
UNSPLIT = -1

# Evenly spaced Poisson(1) quantiles, used to look up how many times a row appears in a bootstrap sample.
_BOOTSTRAP_COUNT_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    np.arange(2**16) / 2**16,
)
_BOOTSTRAP_COUNT_TABLE = _BOOTSTRAP_COUNT_TABLE.astype(np.uint8)


class ForestModel(NamedTuple):
    """A trained forest, stored level by level with the splits of all trees concatenated.

    Node ``k`` routes values above its threshold to child ``2k + 1`` and all others to child ``2k``.
    ``shares`` holds the positive-class probability of each leaf.
    """

    features: Sequence[Sequence[int]]
    thresholds: Sequence[Sequence[float]]
    shares: Sequence[float]


class ForestPlan(NamedTuple):
    """Settings for training a forest on the ``size`` rows in ``parts``, standardised by ``means`` and ``scales``."""

    parts: frozenset[int]
    size: int
    means: Sequence[float]
    scales: Sequence[float]
    trees: int
    depth: int
    min_leaf: int
    seed: int


def fit_forests(blocks_df: DataFrame, plans: Sequence[ForestPlan]) -> list[ForestModel]:
    """Train forests on ``examples.pack`` output, using Gini impurity and sqrt(n_features) candidates per split."""
    if not plans:
        return []
    edges = _compute_bin_edges(blocks_df, plans)
    splits = [[] for _ in plans]
    leaf_probs = [np.full((plan.trees, 1), np.nan) for plan in plans]
    with cached(_bin_features(blocks_df, plans, edges)) as binned_df:
        for level in range(max(plan.depth for plan in plans)):
            splits_pdf = (
                _split_level(binned_df, plans, splits, level)
                .toArrow()
                .sort_by("tree")
                .to_pandas()
            )
            for forest_id, trees in splits_pdf.groupby("forest"):
                features, split_bins, child_probs = (
                    np.stack(trees[name].tolist())
                    for name in ("features", "cuts", "shares")
                )
                splits[forest_id].append((features, split_bins))
                leaf_probs[forest_id] = np.where(
                    np.isnan(child_probs),
                    leaf_probs[forest_id].repeat(2, axis=1),
                    child_probs,
                )
    return [
        _build_model(splits[forest_id], leaf_probs[forest_id], edges[forest_id])
        for forest_id in range(len(plans))
    ]


def rise_probability(
    forests: Mapping[int, tuple[ForestModel, Scaler]], forest_id_col: Column
) -> Column:
    """Return each row's rise probability, averaged over the trees of the forest selected by ``forest_id_col``."""
    columns = sorted(
        {name.lower() for _, scaler in forests.values() for name in scaler.names}
    )
    scoring_params = {
        forest_id: (
            model,
            [columns.index(name.lower()) for name in scaler.names],
            scaler.means,
            scaler.scales,
        )
        for forest_id, (model, scaler) in forests.items()
    }

    @arrow_udf("double")
    def predict_batch(*arrays: pa.Array) -> pa.Array:
        forest_ids, *values = (array.to_numpy(zero_copy_only=False) for array in arrays)
        scores = np.zeros(len(forest_ids))
        for forest_id, (model, col_indices, means, scales) in scoring_params.items():
            row_indices = np.flatnonzero(forest_ids == forest_id)
            scores[row_indices] = predict(
                model,
                np.stack([values[i][row_indices] for i in col_indices]),
                means,
                scales,
            )
        return pa.array(scores)

    return predict_batch(
        forest_id_col, *(expr(f"double(`{column}`)") for column in columns)
    )


def predict(
    model: ForestModel,
    values: np.ndarray,
    means: Sequence[float],
    scales: Sequence[float],
) -> np.ndarray:
    """Predict rise probabilities from unscaled ``values`` of shape ``(n_features, n_rows)``."""
    return _average_leaf_values(model, _standardise(values, means, scales).T)


def _compute_bin_edges(
    blocks_df: DataFrame, plans: Sequence[ForestPlan]
) -> dict[int, np.ndarray]:
    """Compute upper bin edges per forest and feature, as midpoints between the forest's standardised sample values."""

    def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in examples.unpack(batches):
            for forest_id, plan in enumerate(plans):
                if (
                    part in plan.parts
                    and (
                        sample_mask := block.hashes
                        <= 2.0**64 * BIN_SAMPLE_ROWS / plan.size
                    ).any()
                ):
                    hashes, labels, values = (
                        array.compress(sample_mask, axis=-1) for array in block
                    )
                    yield examples.to_batch(
                        forest_id,
                        Block(
                            hashes,
                            labels,
                            _standardise(values, plan.means, plan.scales),
                        ),
                    )

    def compute_quantile_edges(table: pa.Table) -> pa.Table:
        values = np.sort(
            examples.joined(
                block for _, block in examples.unpack(table.to_batches())
            ).values
        )
        edges = np.full((len(values), BINS - 1), np.inf)
        for feature, sorted_values in enumerate(values):
            distinct = np.unique(sorted_values)
            upper_bounds = (
                distinct
                if len(distinct) <= BINS
                else np.unique(
                    sorted_values[np.arange(1, BINS) * len(sorted_values) // BINS]
                )
            )
            indices = distinct.searchsorted(upper_bounds[upper_bounds < distinct[-1]])
            edges[feature, : len(indices)] = (
                distinct[indices] + distinct[indices + 1]
            ) / 2
        return pa.table({"part": table["part"][:1], "edges": [edges.ravel()]})

    sample_df = blocks_df.mapInArrow(sample_rows, examples.SCHEMA)
    edges_df = sample_df.groupBy("part").applyInArrow(
        compute_quantile_edges, "part int, edges array<double>"
    )
    return {
        forest_id: np.reshape(edges, (-1, BINS - 1))
        for forest_id, edges in edges_df.collect()
    }


def _bin_features(
    blocks_df: DataFrame, plans: Sequence[ForestPlan], edges: Mapping[int, np.ndarray]
) -> DataFrame:
    """Convert feature values to bin indices and set ``part`` to the forest ID.

    Each forest's rows are distributed evenly across its own partitions.
    """
    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    task_rows = min(
        max(
            math.ceil(sum(plan.size for plan in plans) / (3 * parallelism)),
            HISTOGRAM_BLOCK_ROWS // 4,
        ),
        ROWS_PER_TASK,
    )
    forest_by_partition = [
        forest_id
        for forest_id, plan in enumerate(plans)
        for _ in range(math.ceil(plan.size / task_rows))
    ]

    def bin_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
        for part, block in examples.unpack(batches):
            for forest_id, plan in enumerate(plans):
                if part in plan.parts:
                    bins = map(
                        np.searchsorted,
                        edges[forest_id],
                        _standardise(block.values, plan.means, plan.scales),
                    )
                    yield forest_id, block._replace(
                        values=np.array(list(bins), np.uint8)
                    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest_id, block in examples.gather(
            bin_blocks(batches), HISTOGRAM_BLOCK_ROWS
        ):
            n_chunks = min(forest_by_partition.count(forest_id), len(block.labels))
            chunks = map(
                Block, *(np.array_split(array, n_chunks, axis=-1) for array in block)
            )
            assignments = enumerate(chunks, forest_by_partition.index(forest_id))
            yield pa.concat_batches(
                [
                    examples.to_batch(partition_id, chunk)
                    for partition_id, chunk in assignments
                ]
            )

    partitioned_df = blocks_df.mapInArrow(
        assign_partitions, examples.SCHEMA
    ).repartitionById(len(forest_by_partition), "part")
    return partitioned_df.withColumn(
        "part", expr(f"array({', '.join(map(str, forest_by_partition))})[part]")
    )


def _split_level(
    binned_df: DataFrame,
    plans: Sequence[ForestPlan],
    splits: Sequence[list],
    level: int,
) -> DataFrame:
    """Find the best splits at ``level`` per forest and tree, with the child nodes' rise probabilities in ``shares``."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for forest_id, block in examples.gather(
            examples.unpack(batches, np.uint8), HISTOGRAM_BLOCK_ROWS
        ):
            if level < plans[forest_id].depth:
                totals[forest_id] += _class_counts(
                    block, plans[forest_id], splits[forest_id]
                )
        for forest_id, histograms in totals.items():
            counts = [histogram.tobytes() for histogram in histograms]
            yield pa.record_batch(
                {
                    "forest": [forest_id] * len(histograms),
                    "tree": range(len(histograms)),
                    "counts": counts,
                }
            )

    def select_splits(table: pa.Table) -> pa.Table:
        forest_id = table["forest"][0].as_py()
        tree = table["tree"][0].as_py()
        _, candidate_features = _sample_seed_and_features(plans[forest_id], tree, level)
        counts = sum(
            np.frombuffer(partial.as_buffer()) for partial in table["counts"]
        ).reshape(*candidate_features.shape, 2, BINS)
        features, split_bins, child_probs = _find_best_splits(
            counts, candidate_features, plans[forest_id].min_leaf
        )
        return pa.table(
            {
                "forest": [forest_id],
                "tree": [tree],
                "features": [features],
                "cuts": [split_bins],
                "shares": [child_probs],
            }
        )

    histograms_df = binned_df.mapInArrow(
        compute_histograms, "forest bigint, tree bigint, counts binary"
    )
    schema = "forest bigint, tree bigint, features array<bigint>, cuts array<bigint>, shares array<double>"
    return histograms_df.groupBy("forest", "tree").applyInArrow(select_splits, schema)


def _sample_seed_and_features(
    plan: ForestPlan, tree: int, level: int
) -> tuple[np.uint64, np.ndarray]:
    """Return the tree's odd hash multiplier for bootstrapping and the candidate features of each node at ``level``."""
    rng = np.random.default_rng([plan.seed, tree])
    n_features = len(plan.means)
    multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    sort_keys = rng.random((2 ** (level + 1) - 1, n_features))[-(2**level) :]
    return multiplier, sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(n_features))]


def _bootstrap_counts(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    return _BOOTSTRAP_COUNT_TABLE.take(
        ((hashes * multiplier) >> np.uint64(48)).view(np.int64)
    )


def _class_counts(
    block: Block, plan: ForestPlan, splits: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute bootstrap-weighted row counts by tree, node below ``splits``, candidate feature, class and bin."""
    bins = np.ascontiguousarray(block.values)
    class_offsets = block.labels * np.uint16(BINS**2)
    ones, histograms = np.ones(BINS), []
    for tree in range(plan.trees):
        multiplier, candidate_features = _sample_seed_and_features(
            plan, tree, len(splits)
        )
        sample_counts, (n_nodes, n_candidates) = (
            _bootstrap_counts(block.hashes, multiplier),
            candidate_features.shape,
        )
        counts = np.zeros((n_nodes, n_candidates + 1, 2, BINS))
        for node, rows in _rows_by_node(bins, sample_counts, splits, tree).items():
            node_features = candidate_features[node].tolist()
            weights = sample_counts.take(rows).astype(float)
            # Building one joint histogram per feature pair and taking its marginals halves the most expensive step.
            for i, flat_indices in zip(
                range(0, n_candidates, 2),
                _pair_histogram_indices(bins, class_offsets, rows, node_features),
                strict=True,
            ):
                joint_counts = np.bincount(
                    flat_indices, weights, 2 * BINS**2
                ).reshape(2, BINS, BINS)
                counts[node, i], counts[node, i + 1] = (
                    joint_counts @ ones,
                    ones @ joint_counts,
                )
        histograms.append(counts[:, :n_candidates])
    return np.stack(histograms)


def _rows_by_node(
    bins: np.ndarray,
    sample_counts: np.ndarray,
    splits: Sequence[tuple[np.ndarray, np.ndarray]],
    tree: int,
) -> dict[int, np.ndarray]:
    """Map each node below ``splits`` to its in-bag row indices, omitting the children of unsplit nodes."""
    n_nodes = 2 ** len(splits)
    # Out-of-bag rows start at index 1 instead of the root (0), so they end up past the last valid node index.
    node_ids = (sample_counts == 0).astype(np.min_scalar_type(2 * n_nodes))
    for features, split_bins in splits:
        goes_right = np.zeros(len(node_ids), bool)
        for node, (feature, split_bin) in enumerate(
            zip(features[tree].tolist(), split_bins[tree].tolist(), strict=True)
        ):
            goes_right |= (node_ids == node) & (bins[feature] > split_bin)
        node_ids = node_ids + node_ids + goes_right.view(np.uint8)
    active_nodes = [
        node
        for node in range(n_nodes)
        if not splits or splits[-1][0][tree, node // 2] != UNSPLIT
    ]
    if n_nodes <= SCANNED_NODES:
        return {node: (node_ids == node).nonzero()[0] for node in active_nodes}
    order = node_ids.argsort(kind="stable")
    offsets = node_ids.take(order).searchsorted(
        np.arange(n_nodes + 1, dtype=node_ids.dtype)
    )
    return {node: order[offsets[node] : offsets[node + 1]] for node in active_nodes}


def _pair_histogram_indices(
    bins: np.ndarray, class_offsets: np.ndarray, rows: np.ndarray, features: list[int]
) -> Iterator[np.ndarray]:
    """For each feature pair, return the flat indices of ``rows`` in a (class, first bin, second bin) histogram."""
    pairs = zip(features[::2], [*features[1::2], features[0]], strict=False)
    stride = np.uint16(BINS)
    # Indexing costs several times more than arithmetic, so for large nodes compute on all rows and index once.
    if 4 * len(rows) > len(class_offsets):
        return (
            (bins[first] * stride + bins[second] + class_offsets).take(rows)
            for first, second in pairs
        )
    node_class_offsets = class_offsets.take(rows)
    return (
        bins[first].take(rows) * stride + bins[second].take(rows) + node_class_offsets
        for first, second in pairs
    )


def _find_best_splits(
    counts: np.ndarray, candidate_features: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the split with the largest Gini impurity decrease for each node.

    Returns the split features, the last bin of each left child, and both children's rise probabilities.
    """

    def impurity(class_counts: np.ndarray) -> np.ndarray:
        return class_counts.prod(axis=2) / np.maximum(class_counts.sum(axis=2), 1)

    left = counts.cumsum(axis=-1)
    parent = left[..., -1:]
    nodes = np.arange(len(counts))
    right = parent - left
    is_valid = np.minimum(left.sum(axis=2), right.sum(axis=2)) >= min_leaf
    gains = np.where(
        is_valid, impurity(parent) - impurity(left) - impurity(right), 0
    ).reshape(len(nodes), -1)
    best_candidates, split_bins = np.divmod(gains.argmax(axis=1), BINS)
    is_split = gains.max(axis=1) > 0
    child_counts = np.stack(
        [
            left[nodes, best_candidates, :, split_bins],
            right[nodes, best_candidates, :, split_bins],
        ],
        axis=1,
    )
    negatives, positives = (
        np.where(is_split[:, None, None], child_counts, parent[:, :1, :, 0])
        .reshape(-1, 2)
        .T
    )
    child_probs = np.divide(
        positives,
        negatives + positives,
        out=np.full(len(positives), np.nan),
        where=negatives + positives > 0,
    )
    return (
        np.where(is_split, candidate_features[nodes, best_candidates], UNSPLIT),
        split_bins,
        child_probs,
    )


def _build_model(
    splits: Sequence[tuple[np.ndarray, np.ndarray]],
    shares: np.ndarray,
    edges: np.ndarray,
) -> ForestModel:
    """Build a ``ForestModel``, dropping trees with an empty bootstrap sample (possible on very small tables)."""
    has_samples = ~np.isnan(shares[:, 0])
    return ForestModel(
        [features[has_samples].ravel().tolist() for features, _ in splits],
        [
            np.where(features == UNSPLIT, 0, edges[features, split_bins])[has_samples]
            .ravel()
            .tolist()
            for features, split_bins in splits
        ],
        shares[has_samples].ravel().tolist(),
    )


def _average_leaf_values(model: ForestModel, rows: np.ndarray) -> np.ndarray:
    """Return each row's mean leaf value across all trees.

    Trees share split conditions, so each distinct condition is evaluated once. All trees are then traversed
    together, using one row bitmask per node.
    """
    conditions = {}
    n_trees = len(model.features[0])
    leaf_probs = np.array(model.shares)
    levels = [
        [
            conditions.setdefault(condition, len(conditions))
            for condition in zip(features, thresholds, strict=True)
        ]
        for features, thresholds in zip(model.features, model.thresholds, strict=True)
    ]
    n_leaves = 2 ** len(levels)
    means = np.empty(len(rows))
    batch_size = max(SCORED_BITS // max(len(leaf_probs), 64 * n_trees, 1), 8)
    for start in range(0, len(rows), batch_size):
        values = np.ascontiguousarray(rows[start : start + batch_size].T)
        n_rows = values.shape[1]
        n_bytes = math.ceil(values.shape[1] / 8)
        condition_masks = [
            np.packbits(values[feature] > threshold)
            for feature, threshold in conditions
        ]
        condition_masks = np.array(condition_masks, np.uint8).reshape(-1, n_bytes)
        node_masks = np.full((n_trees, n_bytes), 255, np.uint8)
        leaf_ids = np.zeros((n_trees, n_rows), np.min_scalar_type(n_leaves))
        for depth, condition_ids in enumerate(levels):
            right_masks = node_masks & condition_masks[condition_ids]
            goes_right = np.bitwise_or.reduce(
                right_masks.reshape(n_trees, 2**depth, n_bytes), axis=1
            )
            leaf_ids = (
                leaf_ids + leaf_ids + np.unpackbits(goes_right, axis=1, count=n_rows)
            )
            node_masks = np.stack(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(-1, n_bytes)
        means[start : start + batch_size] = leaf_probs.take(
            np.ascontiguousarray(leaf_ids.T) + n_leaves * np.arange(n_trees)
        ).mean(axis=1)
    return means


def _standardise(
    values: np.ndarray, means: Sequence[float], scales: Sequence[float]
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (values - np.array(means)[:, None]) / np.array(scales)[:, None]

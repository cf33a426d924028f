"""Histogram-based gradient boosting: splits are chosen from residual sums aggregated per bin.

Airport indicators are mutually exclusive, so they are bundled into one column with a bin per
airport. Each is still a separate input, but the cost per row is independent of the airport count.

Sums are exact, so most histograms can be derived: a node's by subtracting its smaller sibling's
from its parent's, and a root's from the previous tree's leaves. Tasks aggregate only the rest.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from math import ceil, ulp
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from groundstop.columns import AIRPORT_HOUR_KEY, LABEL
from groundstop.config import Boosting
from groundstop.models import counting
from groundstop.models.counting import BINS, BLOCK_ROWS, Block, Route, joined, words_of
from groundstop.operators.training import ModelInputs

# As in MLlib, bin edges are computed from a sample of about 10,000 rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# Training runs one job per tree level, so small tables use few tasks to limit overhead.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 4_000_000
_TREES_PER_UPDATE = 5
_UPDATES_PER_CHECKPOINT = 10
# Blocks are already pickled bytes; serialising them again would only slow down every read.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass
class Tree:
    """A regression tree in which node 1 is the root and node `n` has children `2n` and `2n + 1`.

    Attributes:
        weight: Shrinkage factor applied to the leaf means.
        splits: The (column, bin) each node splits on. Rows go to the right child if their
            feature falls in a higher bin, or if their airport matches the bin.
        gains: Reduction in residual variance from each split.
        sizes: Row count of each node.
        means: Mean residual of each node.
        steps: Value subtracted from the residuals of a node's rows if the node is a leaf.
        newest: Nodes at the deepest level whose histograms must be computed, one per sibling pair.
    """

    weight: float
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)
    means: dict[int, float] = field(default_factory=dict)
    steps: dict[int, float] = field(default_factory=dict)
    newest: Sequence[int] = (1,)

    def smaller_child(self, node: int) -> int:
        return 2 * node + (self.sizes[2 * node + 1] < self.sizes[2 * node])

    def trunk(self) -> list[int]:
        """Return the root-to-leaf path that always follows the larger child."""
        path = [1]
        while path[-1] in self.splits:
            path.append(self.smaller_child(path[-1]) ^ 1)
        return path

    def left_over(self, histograms: dict[int, np.ndarray]) -> np.ndarray:
        """Derive the next root histogram: exact from leaves, approximate from internal nodes."""
        return sum(
            hist - 1j * self.steps[node] * hist.real
            for node, hist in histograms.items()
        )

    def error_drop(self) -> float:
        """Return the reduction in residual variance achieved by this tree."""
        leaves = [node for node in self.sizes if node not in self.splits]
        root_mean = self.means[1]
        sum_of_squares = sum(
            self.sizes[leaf] * (self.means[leaf] - root_mean) ** 2 for leaf in leaves
        )
        return self.weight * (2 - self.weight) * sum_of_squares / self.sizes[1]

    def route(self, n_features: int) -> Route:
        """Return the minimal representation of the tree that tasks need."""
        splits = sorted(self.splits.items())
        return Route(
            tests={
                node: counting.word_test(*split, n_features) for node, split in splits
            },
            trunk=self.trunk(),
            steps={
                node: step
                for node, step in self.steps.items()
                if node not in self.splits
            },
            newest=self.newest,
        )


class _PrepickledFunction:
    """A callable that is pickled once, to avoid re-serialising its code for every job."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object, **kwargs: object) -> object:
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class _Residuals:
    """Cached training rows. Rewriting them is costly, so updates are batched across trees."""

    def __init__(self, blocks: RDD[Block], n_features: int, n_cells: int) -> None:
        self._blocks = blocks
        self._n_features = n_features
        self._n_updates = 0
        self._count = _PrepickledFunction(
            partial(counting.count, n_features=n_features, n_cells=n_cells)
        )
        self._cached: list[RDD[Block]] = []
        self._pending: tuple[Route, ...] = ()

    def count(self, *trees: Tree) -> list[dict[int, np.ndarray]]:
        """Compute histograms for the `newest` nodes of consecutive trees in a single job."""
        if len(self._pending) >= _TREES_PER_UPDATE:
            self._update()
        routes = tuple(tree.route(self._n_features) for tree in trees)
        build_histograms = partial(self._count, routes=routes, earlier=self._pending)
        histograms = iter(self._blocks.mapPartitions(build_histograms).reduce(add))
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return [dict(zip(tree.newest, histograms)) for tree in trees]

    def subtract(self, tree: Tree) -> None:
        self._pending += (tree.route(self._n_features),)

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()

    def _update(self) -> None:
        self._blocks = self._blocks.map(partial(counting.after, routes=self._pending))
        self._cached.append(self._blocks.persist(_STORAGE_LEVEL))
        self._pending, self._n_updates = (), self._n_updates + 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()


def bin_edges(
    train_df: DataFrame, features: Sequence[str], n_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's upper bin edges from a sample. The last bin is unbounded."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *AIRPORT_HOUR_KEY, *features), F.lit(n_rows)
    )
    sample = (
        train_df.filter(hash_bucket < _BIN_EDGE_SAMPLE_ROWS)
        .select(*_numbers(features))
        .toArrow()
    )
    return [
        _compute_bin_edges(column.drop_null().to_numpy()) for column in sample.columns
    ]


def binned_blocks(
    train_df: DataFrame,
    inputs: ModelInputs,
    edges: list[np.ndarray],
    n_rows: int,
    unit: float,
) -> RDD[Block]:
    """Bin the training rows into blocks, with labels rounded to `unit` as the initial residuals."""
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        ceil(n_rows / _MIN_TASK_ROWS), cores * ceil(n_rows / (cores * _MAX_TASK_ROWS))
    )
    word_type = np.promote_types(np.uint16, np.min_scalar_type(len(inputs.airports)))
    df = train_df.select("airport_code", *_numbers([*inputs.features, LABEL]))
    pack = partial(
        _pack_binned_rows, inputs=inputs, edges=edges, unit=unit, word_type=word_type
    )
    # Sums are exact, so any partitioning works. Repartition after packing to shrink the shuffle.
    packed_df = df.mapInArrow(pack, "words binary, residuals binary").repartition(
        max(n_tasks, 2)
    )
    return packed_df.rdd.mapPartitions(partial(_blocks, word_type=word_type))


@contextmanager
def shared(blocks: RDD[Block]) -> Iterator[RDD[Block]]:
    """Cache and checkpoint the blocks for reuse by `fit_boosted_trees` calls in this context."""
    blocks.persist(_STORAGE_LEVEL).checkpoint()
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def compute_quantization_step(n_rows: int, max_abs_label: float) -> float:
    """Return the smallest step that keeps residual sums exact, and therefore order-independent."""
    return 2 * ulp(n_rows * (max_abs_label or 1.0))


def fit_boosted_trees(
    blocks: RDD[Block], inputs: ModelInputs, boosting: Boosting, unit: float
) -> list[Tree]:
    """Fit each tree to the residuals of the previous ones. The first has weight 1, as in MLlib.

    Each level takes one job. The job for a tree's leaves also speculatively computes the next
    tree's first level from its estimated root split, saving a job if the exact sums confirm it.
    """
    split_level = partial(
        _split, inputs=inputs, min_leaf_rows=boosting.min_leaf_rows, unit=unit
    )
    trees = []
    precomputed = {}
    n_feature_bins = BINS * len(inputs.features)
    n_cells = n_feature_bins + len(inputs.airports) + 1
    with closing(_Residuals(blocks, len(inputs.features), n_cells)) as residuals:
        (level,) = residuals.count(Tree(1.0))
        for tree_idx in range(boosting.rounds):
            tree, leaves = Tree(boosting.learning_rate if tree_idx else 1.0), dict(
                level
            )
            _record_node_stats(tree, 1, level[1][n_feature_bins:].sum(), unit)
            for depth in range(1, boosting.max_depth + 1):
                if not split_level(tree, level):
                    break
                next_tree = Tree(boosting.learning_rate)
                if depth == 1 and (tree_idx, tree.splits[1]) in precomputed:
                    hists = precomputed[tree_idx, tree.splits[1]]
                elif depth == boosting.max_depth and split_level(
                    next_tree, {1: tree.left_over(leaves)}
                ):
                    hists, next_hists = residuals.count(tree, next_tree)
                    precomputed = {(tree_idx + 1, next_tree.splits[1]): next_hists}
                else:
                    (hists,) = residuals.count(tree)
                level = hists | {
                    node ^ 1: leaves.pop(node // 2) - hists[node] for node in hists
                }
                leaves |= level
            trees.append(tree)
            residuals.subtract(tree)
            level = {1: tree.left_over(leaves)}
    return trees


def _split(
    tree: Tree,
    level: dict[int, np.ndarray],
    inputs: ModelInputs,
    min_leaf_rows: int,
    unit: float,
) -> bool:
    """Split each node in `level` that has positive gain, and return whether any was split."""
    n_feature_bins, tree.newest = BINS * len(inputs.features), []
    for node, histogram in level.items():
        bin_idx, gain, left, right = _find_best_split(
            histogram, n_feature_bins, min_leaf_rows
        )
        if gain > 0:
            airport_split = (len(inputs.features), bin_idx - n_feature_bins)
            tree.splits[node] = (
                divmod(bin_idx, BINS) if bin_idx < n_feature_bins else airport_split
            )
            tree.gains[node] = gain
            _record_node_stats(tree, 2 * node, left, unit)
            _record_node_stats(tree, 2 * node + 1, right, unit)
            tree.newest.append(tree.smaller_child(node))
    return bool(tree.newest)


def _record_node_stats(tree: Tree, node: int, total: complex, unit: float) -> None:
    tree.sizes[node], tree.means[node] = int(total.real), float(total.imag / total.real)
    tree.steps[node] = round(tree.weight * tree.means[node] / unit) * unit


def _find_best_split(
    histogram: np.ndarray, n_feature_bins: int, min_leaf_rows: int
) -> tuple[int, float, complex, complex]:
    """Return the first bin with the highest gain, its gain, and the left and right totals."""
    total = histogram[n_feature_bins:].sum()
    cumulative = histogram[:n_feature_bins].reshape(-1, BINS).cumsum(axis=1).ravel()
    # The last bin holds the unknown airports, which have no indicator.
    left = np.concatenate((cumulative, total - histogram[n_feature_bins:-1]))
    right = total - left
    mean_diff = left.imag / left.real.clip(1) - right.imag / right.real.clip(1)
    gains = left.real * right.real * np.square(mean_diff / total.real)
    gains[np.minimum(left.real, right.real) < min_leaf_rows] = 0
    best = int(gains.argmax())
    return best, float(gains[best]), left[best], right[best]


def _numbers(names: Sequence[str]) -> list:
    return [F.col(name).cast("double") for name in names]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, thinned to equal-frequency bins if too many."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    cum_counts, edges = np.cumsum(counts), []
    for midpoint, mid_rank in zip(midpoints, (cum_counts[:-1] + cum_counts[1:]) / 2):
        if mid_rank > (len(edges) + 1) * len(values) / BINS:
            edges.append(midpoint)
    return np.array(edges)


def _pack_binned_rows(
    batches: Iterator[pa.RecordBatch],
    inputs: ModelInputs,
    edges: list[np.ndarray],
    unit: float,
    word_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        airport_codes, *numeric_cols = batch.columns
        *features, labels = (
            column.to_numpy(zero_copy_only=False) for column in numeric_cols
        )
        airport_indices = pc.index_in(
            airport_codes, pa.array(inputs.airports, airport_codes.type)
        )
        airport_bins = airport_indices.fill_null(len(inputs.airports)).to_numpy()
        feature_bins = list(map(np.searchsorted, edges, features))
        packed = {
            "words": words_of(feature_bins, airport_bins, word_type),
            "residuals": np.rint(labels / unit) * unit,
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in packed.items()}
        )


def _blocks(packed: Iterator[Row], word_type: np.dtype) -> Iterator[Block]:
    buffer, n_rows = [], 0
    for record in packed:
        residuals = np.frombuffer(record.residuals)
        words = np.frombuffer(record.words, word_type).reshape(-1, len(residuals))
        buffer.append(Block(words=words, residuals=residuals))
        n_rows += len(residuals)
        if n_rows >= BLOCK_ROWS:
            yield joined(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield joined(buffer)

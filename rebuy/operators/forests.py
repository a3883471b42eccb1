"""Random forests for many training sets at once.

One pass over the rows grows all trees of all forests by one level, so the number
of passes is the depth, however many trees and training sets there are. A pass counts
the rows of both classes per tree, node, input and value range. The counts of a tree
are added up in one task, which finds its splits; only splits reach the driver.

Each tree draws its rows with replacement and weighs the classes of its own sample
equally. Each node tries its own random inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from rebuy.operators.boosting import BINS, Block, Ranges, code_rows, with_probability

# How often a row is drawn follows the Poisson distribution with mean one; a random 16-bit number picks from this list.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


class ForestTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability`` (of class 0 and 1) to rows with ``features``.

    Every tree is complete: node ``i`` leads to ``2i + 1`` if its input is at most the
    cut, else to ``2i + 2``. A node without a split has an infinite cut.
    """

    depth = Param(Params._dummy(), "depth", "levels of splits per tree", TypeConverters.toInt)
    inputs = Param(Params._dummy(), "inputs", "input of each node, tree by tree", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "cut of each node, tree by tree", TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "share of class 1 in each leaf, tree by tree", TypeConverters.toListFloat)
    importances = Param(Params._dummy(), "importances", "share of each input in the impurity removed by splits", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, depth=None, inputs=None, cuts=None, leaves=None, importances=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.importances))

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Probability of class 1 from one line of values per input."""
        depth = self.getOrDefault(self.depth)
        inputs = np.array(self.getOrDefault(self.inputs), np.int64).reshape(-1, 2**depth - 1)
        cuts = np.array(self.getOrDefault(self.cuts)).reshape(inputs.shape)
        return partial(_probability, depth, inputs, cuts, np.array(self.getOrDefault(self.leaves)).reshape(-1, 2**depth))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_probability(dataset, self.scorer())


def _probability(depth: int, inputs: np.ndarray, cuts: np.ndarray, leaves: np.ndarray, columns: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(columns.shape[1]), np.arange(columns.shape[1])
    for tree_inputs, tree_cuts, tree_leaves in zip(inputs, cuts, leaves):
        total += tree_leaves[follow(columns, rows, tree_inputs, tree_cuts, depth)]
    return total / len(leaves)


def follow(columns: np.ndarray, rows: np.ndarray, inputs: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
    """Position of each row among the nodes of level ``depth``."""
    values, size = columns.ravel(), columns.shape[1]
    node = np.zeros(len(rows), np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (values.take(inputs.take(node) * size + rows) > cuts.take(node))
    return node - (2**depth - 1)


def fit_forests(
    rows: DataFrame, members: np.ndarray, trees: int, depth: int, least_rows: int, tried: int, seed: int
) -> list[ForestTrees]:
    """One forest per line of ``members``, which tells for each group of rows whether the forest learns from it.

    ``rows`` have ``features``, ``Target`` and ``group`` (a number from 0). A leaf has at
    least ``least_rows`` rows, and each node tries ``tried`` inputs.
    """
    filled, _, ranges, dealt = code_rows(rows, members)
    context = rows.sparkSession.sparkContext
    blocks = dealt(lambda _: 1)
    parts = blocks.getNumPartitions()
    # Few blocks are copied, so that every core has trees to grow.
    copies = min(trees, -(-2 * context.defaultParallelism // parts))
    spread = blocks.flatMap(lambda b: [(b.number * copies + i, (i, b)) for i in range(copies)])
    state = spread.partitionBy(parts * copies, int).values().persist(StorageLevel.MEMORY_AND_DISK)

    sets, nodes, width = len(members), 2**depth - 1, len(ranges.cuts)
    inputs, cuts = np.zeros((sets, trees, nodes), np.uint8), np.full((sets, trees, nodes), BINS, np.uint8)
    leaves, weights = np.zeros((sets, trees, 2**depth)), np.ones((sets, trees, 2))
    opened = np.zeros((sets, trees, nodes), bool)
    opened[:, :, 0] = True
    saved = np.zeros((sets, trees, width))
    for level in range(depth):
        here = slice(2**level - 1, 2 ** (level + 1) - 1)
        if not opened[:, :, here].any():
            break
        shared = context.broadcast((filled, ranges.bins, inputs, cuts, opened[:, :, here], weights))
        counts = state.flatMap(_class_counts(shared, copies, tried, level, seed))
        if parts > 1:
            counts = counts.partitionBy(max(parts * copies, sets), lambda key: key[0] * trees + key[1]).mapPartitions(_added)
        for (k, t), (which, at, gains, shares, more, balance) in counts.map(_splits_of(shared, least_rows, tried, level, seed)).collect():
            place = np.flatnonzero(opened[k, t, here])
            if level == 0:
                weights[k, t], leaves[k, t, 0] = balance, shares[0].mean() if gains[0] == 0 else 0
            split = gains > 0
            place, which, at = place[split], which[split], at[split]
            inputs[k, t, here][place], cuts[k, t, here][place] = which, at
            np.add.at(saved[k, t], which, gains[split])
            # A node's share stands at its leftmost leaf until the node is split itself.
            for side in (0, 1):
                child = 2 * place + side
                leaves[k, t, child << (depth - level - 1)] = shares[split, side]
                if level < depth - 1:
                    opened[k, t, 2 ** (level + 1) - 1 + child] = more[split, side]
        shared.destroy()
    state.unpersist()
    return [_forest(depth, ranges, k, inputs[k], cuts[k], leaves[k], saved[k]) for k in range(sets)]


def _tried_inputs(seed: int, tree: int, level: int, width: int, tried: int) -> np.ndarray:
    """The inputs that each node of a level tries."""
    return np.random.default_rng([seed, tree, level]).random((2**level, width)).argsort(axis=1)[:, :tried]


def _class_counts(shared, copies: int, tried: int, level: int, seed: int):
    """Drawn rows of a block per open node, tried input, range and class, for every set and tree."""

    def counts(part: tuple[int, Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        first, block = part
        members, bins, inputs, cuts, opened, _ = shared.value
        for k, groups in enumerate(members):
            own = np.flatnonzero(groups[block.group])
            ranged = np.stack([b.take(c.take(own)) for b, c in zip(bins[k], block.codes)])
            values, positive = ranged.ravel(), block.target.take(own).astype(np.int64)
            for t in range(first, inputs.shape[1], copies):
                open_nodes = opened[k, t]
                if not open_nodes.any():
                    continue
                drawn = DRAWS.take(np.random.default_rng([seed, t, k, block.number]).integers(0, 1 << 16, len(own), np.uint16))
                rows = np.flatnonzero(drawn)
                place = follow(ranged, rows, inputs[k, t].astype(np.int64), cuts[k, t], level)
                if not open_nodes.all():
                    kept = np.flatnonzero(open_nodes.take(place))
                    rows, place = rows.take(kept), place.take(kept)
                first_cell = (np.cumsum(open_nodes) - 1).take(place) * BINS
                of_node, times = _tried_inputs(seed, t, level, len(ranged), tried) * len(own), drawn.take(rows)
                side = positive.take(rows)
                found = np.zeros((open_nodes.sum(), tried, BINS, 2), np.int32)
                for i in range(tried):
                    cells = (first_cell + values.take(of_node[:, i].take(place) + rows)) * 2 + side
                    found[:, i] = np.bincount(cells, times, found[:, i].size).reshape(-1, BINS, 2)
                yield (k, t), found

    return counts


def _added(counts: Iterator[tuple[tuple[int, int], np.ndarray]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Counts of each tree, added up over the blocks."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for key, found in counts:
        if key in total:
            total[key] += found
        else:
            total[key] = found
    yield from total.items()


def _splits_of(shared, least_rows: int, tried: int, level: int, seed: int):
    """Best split of each open node of a tree: input, range, removed impurity, and per side the share of class 1 and whether to go on."""

    def splits(tree: tuple[tuple[int, int], np.ndarray]) -> tuple:
        (k, t), counts = tree
        _, bins, _, _, opened, weights = shared.value
        balance = weights[k, t]
        if level == 0:
            classes = counts[0, 0].sum(axis=0)
            balance = classes.sum() / (2 * np.maximum(classes, 1))
        which, at, gains, shares, more = best_splits(counts, balance, least_rows)
        chosen = _tried_inputs(seed, t, level, bins.shape[1], tried)[opened[k, t]]
        return (k, t), (chosen[np.arange(len(which)), which], at, gains, shares, more, balance)

    return splits


def best_splits(counts: np.ndarray, balance: np.ndarray, least_rows: int) -> tuple[np.ndarray, ...]:
    """Per node the input (by position), last range on the left, removed Gini impurity, and both sides' share of class 1 and openness.

    ``counts`` holds rows by node, input, range and class; ``balance`` the weights of the classes.
    """
    left = counts.cumsum(axis=2)
    sides = np.stack([left, left[:, :, -1:] - left])
    sizes, weighted = sides.sum(axis=-1), sides * balance
    total = weighted.sum(axis=-1)
    # Twice the product of the classes, by weight: Gini impurity times weight.
    impurity = 2 * weighted[..., 0] * weighted[..., 1] / np.maximum(total, 1e-12)
    gain = impurity[0, :, :, -1:] - impurity.sum(axis=0)
    gain[(sizes < least_rows).any(axis=0)] = 0
    nodes = np.arange(len(counts))
    which, at = np.unravel_index(gain.reshape(len(counts), -1).argmax(axis=1), gain.shape[1:])
    gains = gain[nodes, which, at]
    gains = np.where(gains > 1e-9, gains, 0.0)
    # Without a split, both sides stand for the whole node.
    whole = (gains == 0)[:, None, None]
    chosen = np.where(whole, sides[0, nodes, 0, -1][:, None], sides[:, nodes, which, at].swapaxes(0, 1))
    shares = chosen[..., 1] * balance[1] / np.maximum((chosen * balance).sum(axis=-1), 1e-12)
    return which, at, gains, shares, (chosen.sum(axis=-1) >= 2 * least_rows) & (chosen > 0).all(axis=-1)


def _forest(depth: int, ranges: Ranges, k: int, inputs: np.ndarray, cuts: np.ndarray, leaves: np.ndarray, saved: np.ndarray) -> ForestTrees:
    values = np.full((len(ranges.cuts), BINS + 1), np.inf)
    for f, of_input in enumerate(ranges.cuts):
        if len(of_input):
            values[f, :BINS] = of_input[ranges.places[k, f]]
    each = saved / np.maximum(saved.sum(axis=1, keepdims=True), 1e-12)
    return ForestTrees(
        depth=depth, inputs=inputs.ravel().tolist(), cuts=values[inputs, cuts].ravel().tolist(), leaves=leaves.ravel().tolist(),
        importances=(each.sum(axis=0) / (each.sum() or 1.0)).tolist(),
    )

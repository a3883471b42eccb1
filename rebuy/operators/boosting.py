"""Gradient-boosted trees for many training sets at once.

Walk-forward folds train on overlapping rows. Fitting them one after another
takes several passes over the rows for every round of every fold. Here one pass
serves all folds: it adds up the gradients of each fold's rows per node, input and
value range, and from these sums come the best splits of one tree level in every
fold. The number of passes is therefore rounds times depth, however many folds there
are, and what a pass sends has a fixed size per fold, however many rows there are.
Rows that fit into one partition need no sums from elsewhere; there, tasks share out
the folds and each grows all trees of its own. The trees are the same either way.

Trees minimise log loss by Newton's method, with the usual penalty of one on leaf
values and at least one unit of curvature per leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Value ranges per input, and points that describe an input's values in one group of rows.
BINS = 32
POINTS = 128
PENALTY = 1.0
LEAST_CURVATURE = 1.0
# Rows of one partition; passes keep their partitions in memory.
PARTITION_ROWS = 1_000_000
# A task is worth its start from this many rows on, counted once per set that learns from them.
TASK_ROWS = 700_000
# The rows' scores are saved after this many rounds, so a lost executor repeats no more.
SAVED_ROUNDS = 25


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability`` (of class 0 and 1) to rows with ``features``.

    Every tree is complete: node ``i`` leads to ``2i + 1`` if its input is at most the
    cut, else to ``2i + 2``.
    """

    start = Param(Params._dummy(), "start", "log-odds before the first tree", TypeConverters.toFloat)
    depth = Param(Params._dummy(), "depth", "levels of splits per tree", TypeConverters.toInt)
    inputs = Param(Params._dummy(), "inputs", "input of each node, tree by tree", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "cut of each node, tree by tree", TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "value of each leaf, tree by tree", TypeConverters.toListFloat)
    importances = Param(Params._dummy(), "importances", "share of each input in the loss saved by splits", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, start=None, depth=None, inputs=None, cuts=None, leaves=None, importances=None):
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
        return partial(_probability, self.getOrDefault(self.start), depth, inputs, cuts, np.array(self.getOrDefault(self.leaves)).reshape(-1, 2**depth))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_probability(dataset, self.scorer())


def with_probability(rows: DataFrame, scorer: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Rows with ``probability`` (of class 0 and 1) added, from their ``features``."""

    @F.pandas_udf("double")
    def probability(features: pd.Series) -> pd.Series:
        return pd.Series(scorer(np.stack(features.to_numpy()).T.copy()) if len(features) else [], dtype=float)

    p = probability(vector_to_array("features"))
    return rows.withColumn("probability", array_to_vector(F.array(1 - p, p)))


def _probability(start: float, depth: int, inputs: np.ndarray, cuts: np.ndarray, leaves: np.ndarray, columns: np.ndarray) -> np.ndarray:
    total = np.full(columns.shape[1], start)
    for tree_inputs, tree_cuts, tree_leaves in zip(inputs, cuts, leaves):
        total += tree_leaves[place_in_tree(columns, slice(None), tree_inputs, tree_cuts, depth)]
    return 1 / (1 + np.exp(-total))


def place_in_tree(columns: np.ndarray, rows: np.ndarray | slice, inputs: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
    """Position of each row among the nodes of level ``depth``."""
    size = len(columns[0][rows])
    place = np.zeros(size, np.int64)
    for level in range(depth):
        first, right = 2**level - 1, np.zeros(size, bool)
        for i in range(2**level):
            above = columns[inputs[first + i]][rows] > cuts[first + i]
            right |= above if level == 0 else above & (place == i)
        place = 2 * place + right
    return place


@dataclass
class Ranges:
    """Value ranges of the inputs: ``cuts`` of all sets together, and what they mean for one set.

    A row's code for an input is the number of cuts below its value. ``bins`` turns
    codes into the ranges of a set, ``places`` ranges of a set into codes. Each set has
    its own ranges, because those of later rows would tell it about its test rows.
    """

    cuts: list[np.ndarray]
    bins: np.ndarray
    places: np.ndarray

    @classmethod
    def of_sets(cls, sizes: np.ndarray, values: np.ndarray, members: np.ndarray) -> Ranges:
        """From each group's number of rows and evenly spaced quantiles per input."""
        own = [[_cuts(values[m, f], sizes[m]) for f in range(values.shape[1])] for m in members]
        cuts = [np.unique(np.concatenate(of_input)) for of_input in zip(*own)]
        bins = np.zeros((len(own), len(cuts), max(map(len, cuts)) + 1), np.uint8)
        places = np.zeros((len(own), len(cuts), BINS), np.int64)
        for k, of_set in enumerate(own):
            for f, mine in enumerate(of_set):
                at = np.searchsorted(cuts[f], mine)
                bins[k, f, : len(cuts[f]) + 1] = np.searchsorted(at, np.arange(len(cuts[f]) + 1))
                places[k, f, : len(mine)] = at
        return cls(cuts, bins, places)


def _cuts(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """At most ``BINS - 1`` values that part the rows of several groups evenly."""
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return distinct[:-1]
    order = np.argsort(values, axis=None)
    reached = np.cumsum(np.repeat(sizes, values.shape[1])[order])
    at = np.searchsorted(reached, reached[-1] * np.arange(1, BINS) / BINS)
    found = np.unique(values.ravel()[order][at])
    return found[found < distinct[-1]]


@dataclass
class Block:
    """Rows of one partition with their codes and, for boosting, their scores so far per training set."""

    number: int
    codes: np.ndarray
    target: np.ndarray
    group: np.ndarray
    scores: np.ndarray | None = None


def _best_splits(sums: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node the input (by position), cut (as code), saved loss, and the leaf values left and right.

    ``sums`` holds gradient and curvature by node, input and range. A node that no cut
    improves sends all its rows to the left.
    """
    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left

    def worth(part):
        return part[..., 0] ** 2 / (part[..., 1] + PENALTY)

    gain = worth(left) + worth(right) - worth(total)
    gain[(left[..., 1] < LEAST_CURVATURE) | (right[..., 1] < LEAST_CURVATURE)] = 0
    nodes = np.arange(len(sums))
    which, at = np.unravel_index(gain.reshape(len(sums), -1).argmax(axis=1), gain.shape[1:])
    gains = gain[nodes, which, at]
    split = gains > 1e-9
    at = np.where(split, at, BINS - 1)
    codes = np.where(split, places[which, at], np.iinfo(np.int64).max)
    sides = np.stack([left[nodes, which, at], right[nodes, which, at]], axis=1)
    return which, codes, np.where(split, gains, 0.0), -sides[..., 0] / (sides[..., 1] + PENALTY)


def code_rows(rows: DataFrame, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, Ranges, Callable[[Callable[[int], int]], RDD]]:
    """Rows with ``features``, ``Target`` and ``group`` as blocks of codes.

    Returns the groups with rows that each set learns from, its share of positive rows,
    the value ranges, and a function that deals the rows to blocks. That function takes
    the wanted number of blocks, given the rows of all sets added up.
    """
    plain = rows.select(vector_to_array("features").alias("x"), F.col("Target").cast("double").alias("y"), F.col("group").cast("int").alias("g"))
    width = len(plain.first()["x"])
    points = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    quantiles = [F.percentile_approx(F.col("x")[f], points, 1000).alias(f"q{f}") for f in range(width)]
    sizes, positives, values = np.zeros(members.shape[1]), np.zeros(members.shape[1]), np.zeros((members.shape[1], width, POINTS))
    for r in plain.groupBy("g").agg(F.count("*").alias("n"), F.sum("y").alias("y"), *quantiles).collect():
        sizes[r["g"]], positives[r["g"]], values[r["g"]] = r["n"], r["y"], [r[f"q{f}"] for f in range(width)]
    filled = members & (sizes > 0)
    ranges = Ranges.of_sets(sizes, values, filled)
    share = np.clip(filled @ positives / (filled @ sizes), 1e-6, 1 - 1e-6)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.stack(b["x"].to_numpy()) if len(b) else np.zeros((0, width))
            codes = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(ranges.cuts)]).astype(np.uint16)
            yield pd.DataFrame({"codes": [codes.tobytes()], "y": [b["y"].to_numpy(np.float32).tobytes()], "g": [b["g"].to_numpy(np.int32).tobytes()]})

    def blocks(number: int, parts: Iterator) -> Iterator[Block]:
        parts = list(parts)
        if parts:
            codes = np.concatenate([np.frombuffer(p["codes"], np.uint16).reshape(width, -1) for p in parts], axis=1)
            target, group = (np.concatenate([np.frombuffer(p[c], kind) for p in parts]) for c, kind in (("y", np.float32), ("g", np.int32)))
            yield Block(number, codes, target, group)

    def dealt(wanted: Callable[[int], int]) -> RDD:
        partitions = max(-(-int(sizes.sum()) // PARTITION_ROWS), wanted(int((filled @ sizes).sum())))
        # Sorted rows make samples repeatable.
        ordered = plain.repartition(partitions, "g", "x", "y").sortWithinPartitions("g", "x", "y")
        return ordered.mapInPandas(coded, "codes binary, y binary, g binary").rdd.mapPartitionsWithIndex(blocks)

    return filled, share, ranges, dealt


def fit_boosted(
    rows: DataFrame, members: np.ndarray, rounds: int, rate: float, depth: int, row_share: float, input_share: float, seed: int
) -> list[BoostedTrees]:
    """One model per line of ``members``, which tells for each group of rows whether the model learns from it.

    ``rows`` have ``features``, ``Target`` and ``group`` (a number from 0). Each round uses
    a share of the rows and of the inputs.
    """
    filled, share, ranges, dealt = code_rows(rows, members)
    starts = np.log(share / (1 - share))
    context, sets, width = rows.sparkSession.sparkContext, len(members), len(ranges.cuts)
    # Small inputs take fewer tasks than there are cores.
    blocks = dealt(lambda learned: min(context.defaultParallelism, -(-learned // TASK_ROWS)))

    def grow(own: slice, sums: Callable, add_tree: Callable) -> dict[str, np.ndarray]:
        return _grow(ranges.places[own], width, rounds, rate, depth, input_share, seed, sums, add_tree)

    if blocks.getNumPartitions() == 1:
        # All sums come from one block, so its sets need not wait for each other: each task takes some of them through all rounds.
        copies = min(sets, context.defaultParallelism)

        def finished(part: tuple[int, Block]) -> tuple[int, dict[str, np.ndarray]]:
            own = slice(part[0], None, copies)
            block, mine, bins = _scored(part[1], starts[own]), filled[own], ranges.bins[own]

            def add_tree(number: int, *tree: np.ndarray) -> None:
                nonlocal block
                block = _with_tree(block, mine, *tree, depth)

            return part[0], grow(own, lambda number, *nodes: _gradient_sums(block, mine, bins, [seed, number], row_share, *nodes), add_tree)

        trees = {}
        for first, found in blocks.flatMap(lambda b: [(i, (i, b)) for i in range(copies)]).partitionBy(copies, int).values().map(finished).collect():
            for name, t in found.items():
                trees.setdefault(name, np.zeros((sets, *t.shape[1:])))[first::copies] = t
    else:
        shared = context.broadcast((filled, ranges.bins))
        state, before = blocks.map(lambda b: _scored(b, starts)).persist(StorageLevel.MEMORY_AND_DISK), None

        def sums(number: int, *nodes) -> np.ndarray:
            nonlocal before
            found = state.map(lambda b: _gradient_sums(b, *shared.value, [seed, number], row_share, *nodes)).treeReduce(np.add)
            if before:
                before.unpersist()
                before = None
            return found

        def add_tree(number: int, *tree: np.ndarray) -> None:
            nonlocal before, state
            before, state = state, state.map(lambda b: _with_tree(b, shared.value[0], *tree, depth)).persist(StorageLevel.MEMORY_AND_DISK)
            if number % SAVED_ROUNDS == SAVED_ROUNDS - 1:
                state.checkpoint()

        trees = grow(slice(None), sums, add_tree)
        state.unpersist()
        shared.destroy()
    return [_model(float(starts[k]), depth, ranges.cuts, {name: t[k] for name, t in trees.items()}) for k in range(sets)]


def _grow(
    places: np.ndarray, width: int, rounds: int, rate: float, depth: int, input_share: float, seed: int, sums: Callable, add_tree: Callable
) -> dict[str, np.ndarray]:
    """Trees of every set, round by round.

    ``sums`` gives the gradients of a level's nodes over all rows, and ``add_tree`` adds a
    finished tree to the rows' scores.
    """
    sets, nodes = len(places), 2**depth - 1
    trees = {name: np.zeros((sets, rounds, n)) for name, n in (("inputs", nodes), ("codes", nodes), ("gains", nodes), ("leaves", 2**depth))}
    for number in range(rounds):
        chosen = np.sort(np.random.default_rng([seed, number]).choice(width, max(1, int(input_share * width)), replace=False))
        inputs, codes = np.zeros((sets, nodes), np.int64), np.zeros((sets, nodes), np.int64)
        for level in range(depth):
            found = sums(number, chosen, inputs, codes, level)
            here = slice(2**level - 1, 2 ** (level + 1) - 1)
            for k in range(sets):
                which, at, gains, values = _best_splits(found[k], places[k][chosen])
                inputs[k, here], codes[k, here], trees["gains"][k, number, here] = chosen[which], at, gains
                if level == depth - 1:
                    trees["leaves"][k, number] = rate * values.ravel()
        trees["inputs"][:, number], trees["codes"][:, number] = inputs, np.minimum(codes, 1 << 20)
        if number < rounds - 1:
            add_tree(number, inputs, codes, trees["leaves"][:, number])
    return trees


def _scored(block: Block, starts: np.ndarray) -> Block:
    """A block with the scores before the first tree."""
    return replace(block, scores=np.repeat(starts.astype(np.float32)[:, None], len(block.target), axis=1))


def _gradient_sums(
    block: Block, members: np.ndarray, bins: np.ndarray, seed: list[int], row_share: float, chosen: np.ndarray, inputs: np.ndarray, codes: np.ndarray, level: int
) -> np.ndarray:
    """Gradient and curvature of a block's rows per set, node of ``level``, chosen input and range."""
    drawn = np.random.default_rng([*seed, block.number]).random(len(block.target)) < row_share
    found = np.zeros((len(members), 2**level, len(chosen), BINS, 2))
    for k, groups in enumerate(members):
        rows = np.flatnonzero(drawn & groups[block.group])
        p = 1 / (1 + np.exp(-block.scores[k][rows].astype(float)))
        gradient, curvature = p - block.target[rows], p * (1 - p)
        first = place_in_tree(block.codes, rows, inputs[k], codes[k], level) * BINS
        for i, f in enumerate(chosen):
            cells = first + bins[k, f].take(block.codes[f].take(rows))
            for j, amount in enumerate((gradient, curvature)):
                found[k, :, i, :, j] = np.bincount(cells, amount, 2**level * BINS).reshape(-1, BINS)
    return found


def _with_tree(block: Block, members: np.ndarray, inputs: np.ndarray, codes: np.ndarray, leaves: np.ndarray, depth: int) -> Block:
    """A block whose scores include one more tree per set."""
    scores = block.scores.copy()
    for k, groups in enumerate(members):
        rows = np.flatnonzero(groups[block.group])
        scores[k, rows] += leaves[k][place_in_tree(block.codes, rows, inputs[k], codes[k], depth)].astype(np.float32)
    return replace(block, scores=scores)


def _model(start: float, depth: int, cuts: list[np.ndarray], trees: dict[str, np.ndarray]) -> BoostedTrees:
    inputs = trees["inputs"].astype(int).ravel()
    values = [float(cuts[f][int(c)]) if c < len(cuts[f]) else float("inf") for f, c in zip(inputs, trees["codes"].ravel())]
    saved = np.bincount(inputs, trees["gains"].ravel(), len(cuts))
    return BoostedTrees(
        start=start, depth=depth, inputs=inputs.tolist(), cuts=values, leaves=trees["leaves"].ravel().tolist(),
        importances=(saved / (saved.sum() or 1.0)).tolist(),
    )

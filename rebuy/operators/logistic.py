"""Class-balanced logistic regression by Newton's method.

The first pass over the rows finds the scale of each input and the size of each class.
Every later one adds up the loss, its gradient and its curvature. What a pass returns
has a fixed size, however many rows there are, and about ten passes reach the exact
minimum, also where inputs nearly depend on each other. Rows that fit into one partition
take a single job, whose task makes all passes; the steps are the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one partition.
PARTITION_ROWS = 250_000


class LogisticScores(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted logistic model; adds ``probability`` (of class 0 and 1) to rows with standardised ``features``."""

    weights = Param(Params._dummy(), "weights", "intercept, then one coefficient per input", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "mean of each input in the training rows", TypeConverters.toListFloat)
    deviations = Param(Params._dummy(), "deviations", "deviation of each input in the training rows", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, weights=None, means=None, deviations=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.weights)[0]

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights)[1:])

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Probability of class 1 from the inputs as they are, one line of values per input."""
        return partial(_probability, *(np.array(self.getOrDefault(p)) for p in (self.weights, self.means, self.deviations)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts = F.zip_with(vector_to_array("features"), F.array(*map(F.lit, self.coefficients.toArray().tolist())), lambda x, b: x * b)
        p = 1 / (1 + F.exp(-F.aggregate(parts, F.lit(self.intercept), lambda total, part: total + part)))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - p, p)))


def fit_logistic(rows: DataFrame, penalty: float, most_passes: int, tolerance: float) -> tuple[np.ndarray, np.ndarray, LogisticScores]:
    """Means and deviations of the inputs, and the model of the inputs standardised by them.

    ``rows`` have ``features`` and ``Target``. The model minimises the log loss, both classes
    weighing half the rows, plus half the penalty times the squared coefficients without the
    intercept. If all rows have one class, only the intercept counts and is infinite.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({"cells": [np.column_stack([b["y"], np.stack(b["x"].to_numpy())]).tobytes()], "n": [len(b)]})

    partitions = max(1, -(-rows.count() // PARTITION_ROWS))
    plain = rows.select(vector_to_array("features").alias("x"), F.col("Target").cast("double").alias("y")).coalesce(partitions)
    blocks = plain.mapInPandas(packed, "cells binary, n int").rdd.map(lambda r: np.frombuffer(r["cells"]).reshape(r["n"], -1))
    if partitions == 1:

        def solved(parts: Iterator[np.ndarray]) -> Iterator[tuple]:
            block = np.concatenate(list(parts))
            yield _solve(lambda sums, _: sums(block), penalty, most_passes, tolerance)

        ((means, deviations, weights),) = blocks.mapPartitions(solved).collect()
    else:
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        means, deviations, weights = _solve(lambda sums, merged: blocks.map(sums).treeReduce(merged), penalty, most_passes, tolerance)
        blocks.unpersist()
    return means, deviations, LogisticScores(weights=weights.tolist(), means=means.tolist(), deviations=deviations.tolist())


def _solve(total: Callable, penalty: float, most_passes: int, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations and weights; ``total`` makes a pass, given the sums of a block and how to merge two of them."""
    n, means, squares, least, most = total(_scale, _merged_scales)
    constant = (least == most) | (squares == 0)
    deviations = np.where(constant, 1.0, np.sqrt(squares / n))[1:]
    weights, positive = np.zeros(len(means)), means[0]
    if constant[0]:
        weights[0] = np.inf if positive else -np.inf
        return means[1:], deviations, weights

    balance = np.array([0.5 / (1 - positive), 0.5 / positive])
    penalties = np.append(0.0, np.full(len(weights) - 1, penalty))
    step, length, reached = np.zeros_like(weights), 1.0, np.inf
    for _ in range(most_passes):
        there = weights - length * step
        loss, gradient, curvature = total(_loss_sums(there, means[1:], deviations, balance), _merged_losses)
        loss += penalties @ there**2 / 2
        if not loss <= reached + 1e-12 * abs(reached):
            length /= 2
            continue
        gradient = gradient + penalties * there
        weights, reached, length = there, loss, 1.0
        step = np.linalg.solve(curvature + np.diag(penalties), gradient)
        if gradient @ step < tolerance:
            break
    # The last step has been worked out already; close to the minimum it needs no check.
    return means[1:], deviations, weights - length * step


def _probability(weights: np.ndarray, means: np.ndarray, deviations: np.ndarray, columns: np.ndarray) -> np.ndarray:
    log_odds = reduce(lambda total, i: total + (columns[i] - means[i]) / deviations[i] * weights[i + 1], range(len(means)), weights[0])
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def _scale(block: np.ndarray) -> tuple:
    """Rows, and per column the mean, squared distances from it, and bounds."""
    means = block.mean(axis=0)
    return len(block), means, ((block - means) ** 2).sum(axis=0), block.min(axis=0), block.max(axis=0)


def _merged_scales(a: tuple, b: tuple) -> tuple:
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * b[0] / n, a[2] + b[2] + apart**2 * a[0] * b[0] / n, np.minimum(a[3], b[3]), np.maximum(a[4], b[4])


def _merged_losses(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def _loss_sums(weights: np.ndarray, means: np.ndarray, deviations: np.ndarray, balance: np.ndarray):
    """Weighted log loss of a block with its gradient and curvature."""

    def sums(block: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        y, x = block[:, 0], np.column_stack([np.ones(len(block)), (block[:, 1:] - means) / deviations])
        w, log_odds = balance[y.astype(int)], x @ weights
        p = 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))
        loss = w @ (np.logaddexp(0, log_odds) - y * log_odds)
        return loss, x.T @ (w * (p - y)), x.T @ (x * (w * p * (1 - p))[:, None])

    return sums

"""Exact top-k inner products by no-random-access aggregation.

Every component has a list of its values over all vectors, sorted from best to
worst for the sign of the query's component. The lists are read from their
tops, equally deep. A value that has been read counts as it is; one that has
not lies between the list's last-read value and its end, which bounds the
score from both sides. Vectors whose upper bound is below the k-th best lower
bound can no longer qualify. Reading goes on until few can; their final scores
are then resolved. Vectors without any dominant component need most of each list.

The work is a grid: cells of vectors meet blocks of queries, each of bounded
size, and the best k of every cell compete for the final ranks. Neither side
has to fit in one task, and nothing is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import read_table, stored

CELL_VECTORS = 8192
BLOCK_QUERIES = 4096
BATCH = 256
SCALE = 256


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """Floats multiply fast, and exactly while every sum stays below 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.float64 if most < 2**53 else np.int64


def may_qualify(queries: np.ndarray, items: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """For each query the items that can still be among its best ``k``, once most others are ruled out.

    ``own`` marks the pairs that take no part.
    """
    lists = np.sort(items, axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    open_, depth = ~own, len(items) // 8
    while k < len(items) and 0 < depth < len(items):
        high, low = lists[-depth], lists[depth - 1]
        most = np.maximum(items, high) @ up
        most += np.minimum(items, low) @ down
        least = np.where(items >= high, items, lists[0]) @ up
        least += np.where(items <= low, items, lists[-1]) @ down
        least = np.where(own, -np.inf if least.dtype == float else np.iinfo(np.int64).min, least.T)
        bar = np.partition(least, -k, axis=1)[:, -k]
        open_ &= most.T >= bar[:, None]
        if open_.sum() <= max(4 * k * len(queries), open_.size // 16):
            break
        # Beyond half of a list, each step halves what is unread.
        depth = min(2 * depth, (depth + len(items) + 1) // 2)
    return open_


def best_of_cell(queries: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` items of one cell for each query: higher scores first, then smaller ids."""
    found = []
    if len(queries) and len(items):
        width = max(queries["x"].map(len).max(), items["x"].map(len).max())
        x, ids, rows = _matrix(items["x"], width), items["vec_id"].to_numpy(), items["row"].to_numpy()
        q = _matrix(queries["x"], width)
        kind = _exact(q, x)
        x, q = x.astype(kind), q.astype(kind)
        for at in range(0, len(q), BATCH):
            block, own = q[at : at + BATCH], queries["row"].to_numpy()[at : at + BATCH, None] == rows[None, :]
            for i, open_ in enumerate(may_qualify(block, x, own, k)):
                left = np.flatnonzero(open_)
                scores = (x[left] @ block[i]).astype(np.int64)
                best = np.lexsort((ids[left], -scores))[:k]
                query = queries.iloc[at + i]
                found += [(query["row"], query["vec_id"], ids[left[b]], scores[b]) for b in best]
    return pd.DataFrame(found, columns=["query_row", "query_id", "vec_id", "score"], dtype="int64")


def nearest(vectors: DataFrame, is_query: str, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which the expression
    ``is_query`` holds are queries, and every row but the query's own is a
    candidate. Components count as ``floor(scale * x)``. Rows with a null id,
    a null vector, or a null or non-finite component take no part. Ties go to
    the smaller ``vec_id``. A repeated query row gets an answer of its own.
    """
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(
        vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("x"), F.expr(is_query).alias("is_query"))
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    cells, blocks = -(-total // CELL_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    place = F.xxhash64("row")

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    items = rows.select("row", "vec_id", "x", F.lit(False).alias("asks"), F.pmod(place, F.lit(cells)).cast("int").alias("cell")).withColumn("block", spread(blocks))
    queries = rows.where("is_query").select("row", "vec_id", "x", F.lit(True).alias("asks"), F.pmod(place, F.lit(blocks)).cast("int").alias("block")).withColumn("cell", spread(cells))
    best = (
        queries.unionByName(items)
        .groupBy("cell", "block")
        .applyInPandas(lambda rows: best_of_cell(rows[rows["asks"]], rows[~rows["asks"]], k), "query_row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all of them."""
    return nearest(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")

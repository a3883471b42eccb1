"""Top-k search against all inner products."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from rebuy.llm import topk
from rebuy.llm.topk import may_qualify, nearest, nearest_embeddings


def plain(rows, asked, k):
    whole = {i: (v, [int(np.floor(256 * float(x))) for x in e]) for i, (v, e) in enumerate(rows) if v is not None and e is not None and all(x is not None and np.isfinite(x) for x in e)}
    out = []
    for i, (v, q) in whole.items():
        if asked(v):
            scores = sorted((-sum(a * b for a, b in zip(q, x)), w) for j, (w, x) in whole.items() if j != i)
            out += [(v, n + 1, w, -s) for n, (s, w) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_all_products_on_embeddings(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, f"{data_dir}/sf0.01").collect())) == plain(rows, lambda v: v % 50 == 0, 5)


@pytest.mark.parametrize("cell", [3, 8192])
def test_ties_repeats_and_unusable_rows(spark, monkeypatch, cell):
    monkeypatch.setattr(topk, "CELL_VECTORS", cell)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 2)
    rows = [(i, [0.5, -0.25, float(i % 3)]) for i in range(20)] + [(0, [0.5, -0.25, 0.0])] * 2
    rows += [(30, None), (40, [None, 1.0]), (50, [float("nan")]), (60, [float("inf")]), (None, [1.0]), (70, []), (80, [-1.0]), (90, [3e9, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest(vectors, "vec_id % 10 = 0", 4).collect())) == plain(rows, lambda v: v % 10 == 0, 4)
    assert nearest(vectors.where("vec_id = 10"), "true").count() == 0
    assert nearest(vectors.limit(0), "true").count() == 0


def test_bounds_rule_out_most_of_a_clustered_set():
    rng = np.random.default_rng(1)
    items = np.concatenate([rng.integers(90, 110, (20, 8)), rng.integers(-20, 20, (2000, 8))]).astype(float)
    open_ = may_qualify(items[:3], items, np.arange(3)[:, None] == np.arange(len(items)), 5)
    assert open_.sum(axis=1).max() <= 20


def test_bounds_rule_out_most_vectors(data_dir):
    rows = pq.read_table(f"{data_dir}/sf0.1/embeddings.parquet").to_pydict()
    x = np.floor(np.array(rows["embedding"], float) * 256)
    asked = np.flatnonzero(np.array(rows["vec_id"]) % 50 == 0)
    own = asked[:, None] == np.arange(len(x))
    open_ = may_qualify(x[asked], x, own, 5)
    assert open_.mean() < 0.1
    scores = np.where(own, -np.inf, x[asked] @ x.T)
    fifth = np.sort(scores, axis=1)[:, -5:-4]
    assert open_[scores >= fifth].all()

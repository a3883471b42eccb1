"""Targets against plain water filling; budgets are met to the word."""

from collections import defaultdict

import pytest

from rebuy.llm.mixing import document_mix, mixed_documents, plan_mix, source_targets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken int"


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, sum(sizes.values())
    full = set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        rate = left / max(1, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and weight[s] * rate > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * rate for s in names}
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 5, None: 7}, {"a": 1, "b": 1, "c": 900, "d": 3, "é": 40, "Z": 8}, {"x": 0, "y": 5}, {"x": 0}, {"only": 9}])
def test_targets_match_plain_sharing(spark, sizes):
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_budgets_are_met_to_the_word(spark, data_dir):
    rows = document_mix(spark, f"{data_dir}/sf0.01").collect()
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
    assert len(rows) == 1000 and all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    assert sorted(rows) == sorted(document_mix(spark, f"{data_dir}/sf0.01").collect())


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, f" w{i} two\tthree  é\nfive ", "en", "b" if i % 4 else "a", 1, 1) for i in range(40)]
    rows += [(1, rows[1][1], "en", "b", 1, 1)] * 20 + [(None, None, None, None, None, None), (77, "", None, "a", 0, 1), (78, "x y", None, None, 3, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed, wanted = defaultdict(int), defaultdict(int)
    got = mixed_documents(spark, docs, "")
    for r in got.collect():
        mixed[r.source] += len((r.text or "").split())
    for r in plan_mix(docs).select("source", "target").distinct().collect():
        wanted[r.source] = round(r.target)
    assert dict(mixed) == dict(wanted)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert got.where("doc_id = 77 OR doc_id IS NULL").count() == 2
    assert mixed_documents(spark, spark.createDataFrame([], SCHEMA), "").count() == 0

"""Line labelling: counts against plain rules, decoding against all paths, verdicts on held-out documents."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from rebuy.llm.lines import COUNTS, FEATURES, LineField, fit_field, judge_texts
from rebuy.llm.tables import in_split

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(8)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_rules(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t\n", "é ü\n é ü\n\n", "a b c d e f g h", "a " * 8, "a " * 9, "x y \x1f z 日本 🙂|<", "w " * 60_000 + "\n" + "long" * 20_000]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "# ", "É ", "\t", "&"], k=draw.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "kept before", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, own int")
    found = judge_texts(docs, None).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in COUNTS) for r in found] == [plain(t) for t in texts]
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.own == 1 and r.kept == (not r.base_failed)


def test_decoding_finds_the_best_path():
    draw = np.random.default_rng(2)
    for lines in (1, 2, 7):
        field = LineField(draw.normal(size=(FEATURES, 2)), draw.normal(size=(2, 2)))
        x = draw.normal(size=(lines, FEATURES))
        scores = x @ field.weights

        def score(path):
            return sum(scores[i, k] for i, k in enumerate(path)) + sum(field.moves[a, b] for a, b in itertools.pairwise(path))

        assert tuple(field.labels(x)) == max(itertools.product((0, 1), repeat=lines), key=score)


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    aside = in_split(F.col("doc_id"), 5, 2)
    judged = judge_texts(docs.join(labels.where(aside), "doc_id"), fit_field(docs, labels.where(~aside)))
    kept = {r.quality: r.kept for r in judged.where("n_words >= 20").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.1, kept


def test_boilerplate_is_found_inside_a_text(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = fit_field(docs, labels)
    # Invented lines: prose, then a block of menu items.
    prose = ["The road ran down to the river, and nobody had walked it for years.", "When the rain came the fields were grey and the birds were gone."]
    prose += ["Her brother had left for the coast in spring, and no letter came.", "So she took the lamp from its hook and went out to look for the dog."]
    menu = ["home | shop | cart | help | login | more | news | jobs"] * 6
    docs = spark.createDataFrame([(1, "\n".join(prose + menu)), (2, "\n".join(prose[:2]))], "doc_id long, text string")
    found = judge_texts(docs, field).orderBy("doc_id").collect()
    assert found[0].labels == "ccccbbbbbb" and found[1].labels == "cc" and found[1].kept


def test_odd_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "plain words " * 20), (1, "plain words"), (2, "*** ### $$$"), (None, None), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (99, 1), (None, 0), (3, 1)], "doc_id long, quality int")
    assert judge_texts(docs, fit_field(docs, labels)).count() == 5
    assert fit_field(docs, labels.limit(0)) is None
    assert judge_texts(docs.limit(0), fit_field(docs.limit(0), labels)).count() == 0

"""Language identification: held-out accuracy, codewords and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.llm.language import code_book, document_languages, fit, identify, keep_identified

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def test_codewords_lie_far_apart():
    for n in (2, 4, 7, 12):
        codes = code_book(n)
        apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= max(1, codes.shape[1] // 4)


def test_held_out_documents_are_identified(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows_get_a_defined_result(spark):
    rows = [(i, t, l, None, None, "x") for i, (t, l) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("", None), ("12 34 !?", "de"), ("the dog " * 300_000, None)])]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in identify(docs, fit(docs)).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert found[2].score == 0.0 and 0.5 < found[5].score <= 1.0


def test_languages_of_many_documents_share_the_sample(spark):
    many = spark.range(9_000_000).selectExpr("id AS doc_id", "'the cat and the dog' AS text", "'en' AS lang")
    few = spark.range(-50, 0).selectExpr("id AS doc_id", "'der hund und die katze' AS text", "'de' AS lang")
    model = fit(many.unionByName(few), sample=80)
    assert model.languages == ["de", "en"]


@pytest.mark.parametrize("labels", [[], ["en"]])
def test_few_or_no_languages(spark, labels):
    docs = spark.createDataFrame([(i, "some text", l, "s", 9, "x") for i, l in enumerate(labels)], SCHEMA)
    unseen = spark.createDataFrame([(None, "other text", None, None, None, None)], SCHEMA)
    found = identify(unseen, fit(docs)).first()
    assert found.lang_pred == (labels[0] if labels else "und") and np.isfinite(found.score)
    assert keep_identified(spark, docs, "").count() == len(labels)


def test_own_columns_are_kept(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", 5.0, "mine"), (2, "der hund", "de", 6.0, "too")], "doc_id long, text string, lang string, score double, lang_pred string")
    assert sorted(map(tuple, keep_identified(spark, docs, "").collect())) == sorted(map(tuple, docs.collect()))


def test_every_language_is_learned(spark):
    rows = [(i, f"word{i} of tongue{i} here", f"l{i:04}", None, None, "x") for i in range(1100)]
    docs = spark.createDataFrame(rows + rows[-1:] * 3, SCHEMA)
    model = fit(docs, sample=1100)
    assert len(model.languages) == 1100 and model.languages[-1] == "l1099"

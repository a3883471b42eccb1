"""The corpus pipeline end to end."""

from corpus_pipeline import STAGES, run
from rebuy.llm.language import keep_identified
from rebuy.llm.simhash import keep_one_of_each


def test_pipeline_yields_token_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert found.count() > 100 and found.where("length(ids) <> 4 * n_tokens").count() == 0


def test_clean_documents_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    kept = keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert 800 < keep_one_of_each(spark, docs, "").count() < 1000


def test_empty_documents_pass_all_stages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0

"""Secret spans against Python's regular expressions. All credentials here are made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from rebuy.llm.secrets import document_secrets, find_secrets, listed, mask_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int"
PLAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def plain_spans(text):
    found = [
        (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
        for n, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return ",".join(x[2] for x in sorted(found))


TEXTS = [
    None,
    "",
    "nothing here",
    "é😀 password = 'hunter2hunter2' and TOKEN:abc then Api_Key=\"abcdefgh12\"",
    "token=secret:abcdefghij password=token=abcdefgh",
    "AKIAAKIAABCDEFGH12 xAKIAABCDEFGHIJKL AKIA AKIASHORT",
    "deadbeef" * 4 + " " + "0" * 31 + " f" + "0123456789abcdef" * 9 + "G",
    "secret=" + "deadbeef" * 5,
    "passwd:12345678 " * 3000,
]


def test_base_spans_match_plain_expressions(spark):
    docs = spark.createDataFrame([(i, t, None, "s", None, 1) for i, t in enumerate(TEXTS)], SCHEMA)
    base = find_secrets(docs).select("doc_id", listed(F.filter("spans", lambda s: s["kind"] < 3)).alias("s")).collect()
    assert {r.doc_id: r.s for r in base} == {i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_base_digest_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {r.doc_id: r.base_sha256 for r in document_secrets(spark, folder).collect()}
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert found == {r.doc_id: hashlib.sha256(plain_spans(r.text).encode()).hexdigest() for r in texts}


def test_widely_copied_candidates_are_not_reported(spark):
    own, copied = "sk-9f8Zq7Lm2Xw4Tn6Rb1", "sk-EXAMPLE0000example11"
    rows = [(i, f"use {copied} here", "en", f"owner{i}", 1, 1) for i in range(5)] + [(9, f"use {own} here", "en", "owner1", 1, 1)]
    found = {r.doc_id: r.s for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", listed(F.col("spans")).alias("s")).collect()}
    assert found == {**{i: "" for i in range(5)}, 9: f"owned:4:{4 + len(own)}"}


def test_repeated_use_by_one_owner_stays_live(spark):
    own = "sk-9f8Zq7Lm2Xw4Tn6Rb1"
    rows = [(i, f"use {own} here", "en", "owner", 1, 1) for i in range(6)] + [(i, f"copy {own} copy", "en", "owner", 1, 1) for i in range(6, 9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.live for r in find_secrets(docs).select(F.inline("spans")).collect()} == {True}
    assert {r.text for r in mask_secrets(spark, docs, "").collect()} == {"use [SECRET] here", "copy [SECRET] copy"}
    assert find_secrets(docs, repository="doc_id").where(F.size("spans") > 0).count() == 0


def test_masking_keeps_the_rest_of_the_text(spark):
    key = "deadbeef" * 5
    rows = [(1, f"é secret={key} end", "en", "s", 0, 1), (2, "clean", "en", "s", 5, 1), (None, None, None, None, None, None), (3, f"{key}", "en", "s", 0, 1), (3, f"{key}", "en", "s", 0, 1)]
    got = mask_secrets(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id or 0), r.text or "", r.n_chars or 0) for r in got.collect()) == [
        (0, "", 0), (1, "é [SECRET] end", 14), (2, "clean", 5), (3, "[SECRET]", 8), (3, "[SECRET]", 8)
    ]
    assert mask_secrets(spark, spark.createDataFrame([], SCHEMA), "").count() == 0

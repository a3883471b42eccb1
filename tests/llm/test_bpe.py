"""Chunked encoding against the tokenizer library on whole texts, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rebuy.llm.bpe import VOCABULARY, ChunkEncoder, chunk_cuts, document_tokens, encode, encode_documents, read_vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def made_up_texts():
    rng = random.Random(5)
    pieces = ["the ", "word", "'s", "'", "  ", "\n\n", "\t", "é", "漢字", "😀", "12", "3.5", "<|endoftext|>", " <|endoftext|> ", "<|end", " ", "  ", "\x1c", "\x85", "!!", "aaaa", "ſ", "\r\n", "x" * 40, "é"]
    yield from ["", " ", "a", "a" * 5000, "ab" * 9000, " " * 40000, "漢" * 30000, "word " * 20000, "x " * 300 + "y" * 40000 + " z" * 300]
    for _ in range(300):
        yield "".join(rng.choices(pieces, k=rng.choice([5, 50, 1500])))


def test_chunks_give_the_tokens_of_the_whole_text(path):
    plain, encoder = Tokenizer.from_file(path), ChunkEncoder(*read_vocabulary(path))
    for text in made_up_texts():
        want = plain.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text)
        assert got.tolist() == want, text[:200]
        assert encoder.decode(got) == plain.decode(want, skip_special_tokens=False) == text


def test_a_shared_passage_has_the_same_cuts():
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh ", k=20000))
    near = [{c - at for c in chunk_cuts("x" * at + passage)[0] if c > at + 6000} for at in (0, 777)]
    assert len(near[0] & near[1]) > 0.8 * len(near[0]) > 3


def test_documents_match_the_library(spark, data_dir, path):
    plain, folder = Tokenizer.from_file(path), f"{data_dir}/sf0.01"
    found = {r.doc_id: r for r in document_tokens(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = plain.encode(r.text, add_special_tokens=False).ids
        assert (found[r.doc_id].n_tokens, found[r.doc_id].ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert found[r.doc_id].decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest()


def test_odd_rows(spark, path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, ids int"
    docs = spark.createDataFrame([(1, None, None, None, None, 1), (1, "", "en", "s", 0, 1), (None, "one two", "en", "s", 7, 1)], schema)
    assert sorted(len(r.ids) for r in encode(docs, path).collect()) == [0, 0, 8]
    assert sorted(r.n_tokens for r in encode_documents(spark, docs, "").collect()) == [0, 0, 2]
    assert encode(spark.createDataFrame([], schema), path).count() == 0

r"""Byte-level BPE that encodes text shared by documents once.

A rolling hash over the last 32 characters cuts every text into chunks. The
cuts depend on nothing else, so a passage that many documents share falls into
the same chunks in all of them. Documents are brought together by the smallest
hash among their cuts, which copies and near copies have in common, and each
task encodes a chunk once while it keeps turning up.

A chunk's tokens near its ends can differ from those of the whole text. The
tokenizer never joins a character to white space that follows it, so there
both encodings agree exactly. Each join is repaired by encoding the stretch
from the last such place before it to the first one after it again; if a chunk
has no such place, the stretch grows into the next chunk until there is one.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.tables import read_table

# How byte-level BPE splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
MEAN_CHUNK = 1024
LEAST_CHUNK, MOST_CHUNK = 256, 16384
KEPT_CHUNKS = 4096
AGREES = re.compile(r"\S(?=[ \n\r\t])")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special tokens, of a byte-level BPE file.

    The file writes printable bytes as themselves and the others as the
    characters from U+0100 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return ranks, special


class ChunkEncoder:
    """Encodes and decodes whole texts; keeps the tokens of recent chunks."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], kept_chunks: int = KEPT_CHUNKS):
        self.bpe = tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        self.lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.chunk = lru_cache(kept_chunks)(self._chunk)

    def direct(self, text: str) -> np.ndarray:
        return np.array(self.bpe.encode(text, allowed_special="all"), "<u4")

    def _chunk(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.direct(text)
        return ids, np.cumsum(self.lengths[ids])

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, chunk by chunk."""
        cuts, _ = chunk_cuts(text)
        edges, parts, repaired = [0, *cuts, len(text)], [], 0
        for begin, end in zip(edges[:-1], edges[1:]):
            if repaired >= end and end < len(text):
                continue  # a repair has passed over the whole chunk
            last = end if end == len(text) else self._last_agreement(text, max(begin, repaired), end)
            if last is None:
                last = max(begin, repaired)
            if last > max(begin, repaired) or begin == repaired:
                ids, ends = self.chunk(text[begin:end])
                low = np.searchsorted(ends, len(text[begin : max(begin, repaired)].encode()), "right")
                high = np.searchsorted(ends, len(text[begin:last].encode()), "right")
                parts.append(ids[low:high])
            if end < len(text):
                found = AGREES.search(text, end)
                repaired = found.end() if found else len(text)
                parts.append(self.direct(text[last:repaired]))
            if repaired == len(text):
                break
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    @staticmethod
    def _last_agreement(text: str, begin: int, end: int) -> int | None:
        """The last place in (begin, end) where white space follows another character."""
        reach = 64
        while True:
            start = max(begin, end - reach)
            found = [m.end() for m in AGREES.finditer(text, start, end)]
            if found or start == begin:
                return found[-1] if found else None
            reach *= 4

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def chunk_cuts(text: str) -> tuple[list[int], int]:
    """Where chunks of ``text`` end, apart from its own end, and the smallest hash at a cut.

    A text without cuts has the hash of its last window.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    hashes, factor = (codes + np.uint32(1)) * np.uint32(2654435761), 0x01000193
    for span in (1, 2, 4, 8, 16):
        hashes = np.concatenate([hashes[:span], hashes[span:] + hashes[:-span] * np.uint32(factor)]) if len(hashes) > span else hashes
        factor = factor * factor % 2**32
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    found = np.flatnonzero(mixed < np.uint32(2**32 // MEAN_CHUNK)) + 1
    cuts, last = [], 0
    for cut in [*found.tolist(), len(text)]:
        while cut - last > MOST_CHUNK:
            last += MOST_CHUNK
            cuts.append(last)
        if LEAST_CHUNK <= cut - last and cut < len(text):
            cuts.append(cut)
            last = cut
    return cuts, int(mixed[found - 1].min() if len(found) else mixed[-1] if len(mixed) else 0)


_encoders: dict[int, ChunkEncoder] = {}


def _encoder(shared) -> ChunkEncoder:
    """One encoder for each vocabulary and Python worker."""
    ranks, special = shared.value
    if id(ranks) not in _encoders:
        _encoders.clear()
        _encoders[id(ranks)] = ChunkEncoder(ranks, special)
    return _encoders[id(ranks)]


def gather_similar(docs: DataFrame) -> DataFrame:
    """Bring documents with common passages into the same tasks, next to each other.

    Adaptive execution splits the partition of a large group of copies.
    """

    @F.pandas_udf("long")
    def smallest_cut(text: pd.Series) -> pd.Series:
        return pd.Series([chunk_cuts(t or "")[1] for t in text], dtype="int64")

    return docs.withColumn("_cut", smallest_cut("text")).hint("rebalance", "_cut").sortWithinPartitions("_cut").drop("_cut")


def encode(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """Add ``ids``, the tokens of the whole ``text`` as little-endian 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE file, read on the driver. Strings of
    special tokens become those tokens. A null text counts as empty. With ``decode``,
    ``decoded`` is the text that the ids stand for. Columns of these names that
    ``docs`` has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("ids binary, decoded string")
    def tokens(text: pd.Series) -> pd.DataFrame:
        encoder = _encoder(shared)
        ids = [encoder.encode(t or "") for t in text]
        texts = [encoder.decode(i) for i in ids] if decode else [None] * len(ids)
        return pd.DataFrame({"ids": pd.Series([i.tobytes() for i in ids], dtype=object), "decoded": pd.Series(texts, dtype=object)})

    found = gather_similar(docs).withColumn("_tokens", tokens("text"))
    return found.withColumns({c: F.col("_tokens")[c] for c in (["ids", "decoded"] if decode else ["ids"])}).drop("_tokens")


def _vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to."""
    tokens = encode(docs.select("doc_id", "text"), vocabulary, decode=True)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return token_digests(read_table(spark, folder, "documents"), _vocabulary_path())


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids, ready for training."""
    tokens = encode(docs.select("doc_id", "lang", "source", "text"), _vocabulary_path())
    return tokens.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")

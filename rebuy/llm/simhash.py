"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint holds, for each of 64 bits, the majority among the hashes of the
document's word shingles. Two documents are linked when their fingerprints
differ in at most ``radius`` bits, and a group is everything reachable by links.

Links are found with structured bit masks. Bit i carries a vector of
``radius + 1`` bits, and there is one mask for every non-zero vector v: it
keeps bit i when the dot product of both vectors is odd. Up to ``radius``
vectors never span the whole space, so for any pair within the radius some v is
orthogonal to all the bits in which the two differ. That mask hides every
difference, and the pair is certain to meet in its table.

Equal fingerprints are joined before any search, so a group of exact copies
costs as much as one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.components import connected_components
from rebuy.llm.tables import document_columns, read_table, stored

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
# A table's bucket with more fingerprints than this is split by further masks.
BUCKET_ROWS = 2048
BLOCK_SHINGLES = 1 << 17


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit majority of the shingles' hashes; 0 for a text that is null or has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, span = ends - lengths, min(words_per_shingle, len(words)) - 1
    starts, ends = starts[: len(words) - span], ends[span:]
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), BLOCK_SHINGLES):
        block = slice(i, i + BLOCK_SHINGLES)
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[block].tolist(), ends[block].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of ``text`` as the signed long column ``simhash``."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in text], dtype="int64")

    return docs.withColumn("simhash", simhash("text"))


def covering_masks(radius: int, bits: int = BITS, kept: int = 0) -> list[int]:
    """Masks of which at least one hides any ``radius`` bits, as signed longs.

    Bits set in ``kept``, itself signed or not, are already known to agree: every
    mask keeps them, and the vectors are dealt out over the others alone.
    """
    kept %= 1 << 64
    vectors = 2 ** (radius + 1) - 1
    free = [i for i in range(bits) if not kept >> i & 1]
    masks = []
    for v in range(1, vectors + 1):
        mask = kept | sum(1 << bit for n, bit in enumerate(free) if (v & (1 + n % vectors)).bit_count() & 1)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def link_bucket(prints: np.ndarray, radius: int) -> pd.DataFrame:
    """Links that hold the bucket's near fingerprints together, at most one per fingerprint.

    Walks each component from its smallest member, so that a bucket of n near
    copies yields n - 1 links and not all its pairs.
    """
    prints, links = np.sort(prints), []
    waiting = np.ones(len(prints), bool)
    while waiting.any():
        root = int(np.argmax(waiting))
        waiting[root] = False
        front = [root]
        while len(front):
            near = np.zeros(len(prints), bool)
            for i in front:
                near |= np.bitwise_count((prints ^ prints[i]).view(np.uint64)) <= radius
            front = np.flatnonzero(near & waiting)
            waiting[front] = False
            links += [(prints[i], prints[root]) for i in front]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join all of the distinct ``simhash`` values within ``radius`` bits.

    Every mask deals the fingerprints into buckets by the bits it keeps. Only
    buckets of two or more go on. One with more than ``bucket_rows`` is dealt
    again by masks that also split its remaining bits; as it holds distinct
    values, few free bits are left before it is small enough.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be 0 to 3 bits")
    if bucket_rows < 2048:
        raise ValueError("bucket_rows must be 2048 or more, so that every mask splits a larger bucket")
    spark = prints.sparkSession
    rows, kept, found = prints.select("simhash", F.lit(0).cast("long").alias("kept")), [0], []
    while True:
        pairs = [(k, m) for k in kept for m in covering_masks(radius, kept=k)]
        masks = F.broadcast(spark.createDataFrame(pairs, "kept long, mask long"))
        dealt = rows.join(masks, "kept").select("simhash", "mask", F.col("simhash").bitwiseAND(F.col("mask")).alias("part"))
        if len(kept) > 1:
            dealt = dealt.distinct()
        sizes = dealt.groupBy("mask", "part").agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(dealt.join(sizes, ["mask", "part"]))
        found.append(
            shared.where(F.col("size") <= bucket_rows)
            .groupBy("mask", "part")
            .applyInPandas(lambda bucket: link_bucket(bucket["simhash"].to_numpy(), radius), "a long, b long")
        )
        large = shared.where(F.col("size") > bucket_rows)
        kept = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not kept:
            break
        rows = large.select("simhash", F.col("mask").alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def group_near_duplicates(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Texts that are null or have no words share the fingerprint zero
    and are linked like any others. Null ids are passed over when the smallest
    is taken; a group of only such rows has a null ``component_id``.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), words_per_shingle).drop("text"))
    first = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = stored(connected_components(near_links(first.select("simhash"), radius)).withColumnRenamed("node", "simhash"))
    joined = first.join(roots, "simhash")
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = joined.join(least, "root").select("simhash", F.col("component_id").alias("linked_id"))
    groups = first.join(linked, "simhash", "left").select("simhash", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without their near duplicates: of each group, the one with the smallest id.

    Rows that repeat that id are copies too, so one of them stays.
    """
    groups = group_near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    kept = document_columns(docs).join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["doc_id"])

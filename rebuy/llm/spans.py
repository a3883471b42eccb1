"""Document fingerprints from prefix polynomial hashes.

The hash of a prefix is a polynomial in a fixed base, modulo a prime. With the
hashes of all prefixes of two texts at hand, any span of one can be compared
with any span of the other in one step, and a binary search finds how far two
texts agree from their starts or to their ends. Two bases make a chance
agreement of different spans about as likely as one in 2**62.

A document's neighbour is the next one in order of ``doc_id``. The documents are
range-sorted, so each task compares a run of neighbours as it reads them;
only the two documents at the edges of every run are compared afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import read_table, stored

PRIME = np.uint64(2**31 - 1)
BASES = (911382323, 972663749)
# Equal spans away from the start and the end count from this length on.
SPAN = 24

# The bases, then their inverses, which move a span's hash to the start of the text.
FACTORS = (*BASES, *(pow(b, -1, int(PRIME)) for b in BASES))
_powers = [np.ones(1, np.uint64) for _ in FACTORS]


def powers(which: int, length: int) -> np.ndarray:
    """The first ``length`` powers of a factor; the table doubles as texts get longer."""
    table = _powers[which]
    while len(table) < length:
        table = np.concatenate([table, table * np.uint64(pow(FACTORS[which], len(table), int(PRIME))) % PRIME])
    _powers[which] = table
    return table[:length]


class PrefixHashes:
    """Hashes of all prefixes of a text, for comparing its spans."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(b, self.size) % PRIME) % PRIME]) for b in range(len(BASES))
        ]

    def fingerprint(self) -> str:
        """Length and whole-text hashes, in hexadecimal."""
        return f"{self.size:x}-" + "".join(f"{int(s[-1]):08x}" for s in self.sums)

    def same(self, at: int, other: PrefixHashes, other_at: int, length: int) -> bool:
        """Whether the spans of ``length`` that begin at both places are equal."""
        prime = int(PRIME)
        for b, base in enumerate(BASES):
            mine = (int(self.sums[b][at + length]) - int(self.sums[b][at])) * pow(base, other_at, prime)
            theirs = (int(other.sums[b][other_at + length]) - int(other.sums[b][other_at])) * pow(base, at, prime)
            if (mine - theirs) % prime:
                return False
        return True

    def common(self, other: PrefixHashes, from_end: bool = False, most: int | None = None) -> int:
        """How long both texts agree from their starts, or to their ends, by binary search."""
        low, high = 0, min(self.size, other.size) if most is None else most
        while low < high:
            middle = (low + high + 1) // 2
            places = (self.size - middle, other.size - middle) if from_end else (0, 0)
            if self.same(places[0], other, places[1], middle):
                low = middle
            else:
                high = middle - 1
        return low

    def spans(self, begin: int, end: int) -> np.ndarray:
        """Hashes of the spans of ``SPAN`` characters in a stretch, wherever they lie in the text."""
        at = np.arange(begin, end - SPAN + 1)
        keys = []
        for b in range(len(BASES)):
            back = powers(b + len(BASES), end)[at]
            keys.append((self.sums[b][at + SPAN] + PRIME - self.sums[b][at]) % PRIME * back % PRIME)
        return keys[0] << np.uint64(31) | keys[1]


def covered(keys: np.ndarray, others: np.ndarray) -> int:
    """Characters that lie in a span of ``keys`` (one for every place) that is also in ``others``."""
    marks = np.zeros(1 << 16, bool)
    marks[others & np.uint64(0xFFFF)] = True
    hits = np.flatnonzero(marks[keys & np.uint64(0xFFFF)])
    hits = hits[np.isin(keys[hits], others)]
    return SPAN + int(np.minimum(np.diff(hits), SPAN).sum()) if len(hits) else 0


def likeness(a: PrefixHashes, b: PrefixHashes) -> float:
    """Share of the longer text that equal passages cover: 1 for equal texts, two empty ones too.

    Counts the common start, the common end, and between them every passage of
    ``SPAN`` characters or more that occurs anywhere in the rest of the other
    text. Passages are looked up from every place, so each counts at full length;
    of both texts' covered characters the smaller number counts.
    """
    longer = max(a.size, b.size)
    if not longer:
        return 1.0
    start = a.common(b)
    end = a.common(b, from_end=True, most=min(a.size, b.size) - start)
    equal = start + end
    if min(a.size, b.size) - equal >= SPAN:
        mine, theirs = a.spans(start, a.size - end), b.spans(start, b.size - end)
        equal += min(covered(mine, theirs), covered(theirs, mine))
    return min(1.0, equal / longer)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(doc_id, text: str, hashes: PrefixHashes, following: str, next_hashes: PrefixHashes) -> tuple:
    changed = edited(text, following)
    changed_hashes = PrefixHashes(changed)
    return (
        doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), hashes.fingerprint(), changed_hashes.fingerprint(),
        likeness(hashes, changed_hashes), likeness(hashes, next_hashes),
    )


def _frame(rows: list[tuple], extra: tuple[str, ...] = ()) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")] + list(extra))
    return frame.astype({c: "Int64" for c in ("doc_id", "n_chars", *extra[:1])})


def _compare_run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document of a sorted run with the next; pass on the first and last text."""
    run, held, rows = TaskContext.get().partitionId(), None, []

    def edge(side: str, doc_id: int | None, text: str) -> tuple:
        return (doc_id, *[None] * 6, run, side, text)

    for frame in frames:
        for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
            doc_id, text = None if pd.isna(doc_id) else int(doc_id), text or ""
            hashes = PrefixHashes(text)
            rows.append((*_compared(*held, text, hashes), run, None, None) if held else edge("first", doc_id, text))
            held = (doc_id, text, hashes)
            if len(rows) == 500:
                yield _frame(rows, ("run", "edge", "text"))
                rows = []
    if held:
        yield _frame([*rows, edge("last", *held[:2])], ("run", "edge", "text"))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike it is to both neighbours.

    Documents follow each other by ``doc_id``, nulls first, those that share one
    by a hash of their texts; after the last comes the first. A null text
    counts as empty. A single document is its own neighbour.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ranged = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    compared = stored(ranged.mapInPandas(_compare_run, COLUMNS + ", run int, edge string, text string"))
    firsts = compared.where("edge = 'first'").select("run", F.col("text").alias("following"))
    lasts = compared.where("edge = 'last'").select("run", "doc_id", "text")
    # One row per run, without texts: the run that follows each, the last one's being the first.
    runs = firsts.select("run")
    order = Window.orderBy("run")
    follows = runs.withColumn("then", F.lead("run").over(order)).withColumn("then", F.coalesce("then", F.min("run").over(Window.partitionBy())))
    pairs = lasts.join(follows, "run").join(firsts.withColumnRenamed("run", "then"), "then").select("doc_id", "text", "following")

    def compare_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, following in zip(frame["doc_id"].astype("Int64"), frame["text"], frame["following"]):
                yield _frame([_compared(None if pd.isna(doc_id) else int(doc_id), text, PrefixHashes(text), following, PrefixHashes(following))])

    inner = compared.where("edge IS NULL").drop("run", "edge", "text")
    return inner.unionByName(pairs.mapInPandas(compare_edges, COLUMNS))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return fingerprint_neighbours(read_table(spark, folder, "documents"))

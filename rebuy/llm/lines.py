r"""Quality rules for whole texts, with lines labelled as content or boilerplate.

A linear-chain conditional random field reads the lines of a text in order. Each
line is described by what its characters are (letters, capitals, digits, symbols,
marks), by its length and by whether it repeats an earlier line; neighbouring
lines influence each other. Viterbi decoding gives the best sequence of labels,
and a text is kept when at least half of its words are in content lines.

The field is trained on labelled documents: the lines of a good one count as
content, those of a bad one as boilerplate. Good and bad documents follow each
other in one long sequence, so the field also learns how labels change. The few
boilerplate lines that good documents hold are noise that training averages out.

Two fixed rules come first: texts of fewer than 20 words go, and so do those
in which over 30% of the words lie in repeated passages of eight words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.tables import read_table

SAMPLE = 4000  # labelled documents that training takes at most
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
STEPS, RATE, DECAY = 200, 0.5, 1e-3
CHAIN = 64  # lines that training reads as one sequence

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
# Kinds of bytes: 0 other, 1 small letter or part of a longer character, 2 capital, 3 digit, 4 symbol, 5 mark, 6 space.
KINDS = np.zeros(256, np.uint8)
KINDS[97:123] = KINDS[128:] = 1
KINDS[65:91], KINDS[48:58] = 2, 3
for kind, members in ((4, SYMBOLS), (5, b".,;:!?'\"()-"), (6, SPACES)):
    KINDS[list(members)] = kind
FEATURES = 15
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` (a power of two) words found more than once."""
    if len(words) <= window:
        return 0
    numbers: dict = {}
    same = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # Windows of doubled length are equal when both of their halves are.
    width = 1
    while width < window:
        pairs = same[:-width] * len(words) + same[width:]
        same = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    again = np.flatnonzero(np.bincount(same)[same] > 1)
    ends = np.zeros(len(words) + 1, np.int64)
    np.add.at(ends, again, 1)
    np.add.at(ends, again + window, -1)
    return int((np.cumsum(ends) > 0).sum())


def text_lines(data: bytes) -> list[bytes]:
    """The lines that hold a word."""
    return [line for line in data.split(b"\n") if line.strip(SPACES)]


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: shares of byte kinds, and marks for length, ending and repetition."""
    if not lines:
        return np.zeros((0, FEATURES), np.float32)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    first = np.cumsum(length) - length
    kinds = KINDS[np.frombuffer(b"".join(lines), np.uint8)]
    x = np.zeros((len(lines), FEATURES), np.float32)
    x[:, 0] = 1
    for kind in range(7):
        x[:, 1 + kind] = np.add.reduceat((kinds == kind).astype(np.int64), first) / length
    x[:, 8] = x[:, 5] > 0.02
    x[:, 9] = x[:, 3] > 0.3
    x[:, 10] = np.minimum(np.log2(length + 1) / 10, 1.5)
    x[:, 11] = length < 40
    seen: set = set()
    for i, line in enumerate(lines):
        x[i, 12] = line in seen
        seen.add(line)
        x[i, 13] = line.rstrip(SPACES)[-1:] in (b".", b"!", b"?", b":")
        x[i, 14] = b"!!" in line or b"??" in line
    return x


@dataclass(frozen=True)
class LineField:
    weights: np.ndarray  # features x (boilerplate, content)
    moves: np.ndarray  # from label x to label

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The most likely sequence of labels; 1 is content. Of equal ones the first in order wins."""
        scores = x @ self.weights
        best, back = scores[:1].reshape(-1), np.zeros((len(scores), 2), np.int8)
        for i in range(1, len(scores)):
            ways = best[:, None] + self.moves
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[i]
        path = np.zeros(len(scores), np.int8)
        if len(scores):
            path[-1] = best.argmax()
            for i in range(len(scores) - 1, 0, -1):
                path[i - 1] = back[i, path[i]]
        return path


def train_field(good: list[np.ndarray], bad: list[np.ndarray]) -> LineField:
    """Fit to the lines of good and bad texts by gradient steps on the conditional likelihood.

    Texts of both kinds take turns; those of the rarer kind are repeated.
    """
    turns = max(len(good), len(bad))
    texts = [(kind[i % len(kind)], label) for i in range(turns) for label, kind in enumerate((bad, good)) if kind]
    rows, label = np.concatenate([x for x, _ in texts]), np.repeat([g for _, g in texts], [len(x) for x, _ in texts])
    lines, chains = len(rows), -(-len(rows) // CHAIN)
    x, there = np.zeros((chains * CHAIN, FEATURES)), np.arange(chains * CHAIN) < lines
    x[:lines] = rows
    real_line = np.zeros((chains * CHAIN, 2))
    real_line[np.arange(lines), label] = 1
    x, there, real_line = x.reshape(chains, CHAIN, -1), there.reshape(chains, CHAIN), real_line.reshape(chains, CHAIN, 2)
    real_move = np.einsum("nti,ntj->ij", real_line[:, :-1], real_line[:, 1:])

    w, moves, past_w, past_moves = np.zeros((FEATURES, 2)), np.zeros((2, 2)), 1e-8, 1e-8
    for _ in range(STEPS):
        scores = x @ w
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, CHAIN):
            step = np.logaddexp(*(forward[:, t - 1, k, None] + moves[k] for k in (0, 1))) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
            s = CHAIN - t
            after = scores[:, s] + backward[:, s]
            step = np.logaddexp(*(moves[:, k] + after[:, k, None] for k in (0, 1)))
            backward[:, s - 1] = np.where(there[:, s, None], step, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
        chance = np.exp(forward + backward - total) * there[..., None]
        joint = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None]
        joint = (np.exp(np.minimum(joint, 0)) * there[:, 1:, None, None]).sum(axis=(0, 1))
        up_w = np.tensordot(x, real_line - chance, ((0, 1), (0, 1))) / lines - DECAY * w
        up_moves = (real_move - joint) / lines - DECAY * moves
        past_w, past_moves = past_w + up_w**2, past_moves + up_moves**2
        w, moves = w + RATE * up_w / np.sqrt(past_w), moves + RATE * up_moves / np.sqrt(past_moves)
    return LineField(w, moves)


def fit_field(docs: DataFrame, labels: DataFrame) -> LineField | None:
    """Train on up to ``SAMPLE`` documents with a ``quality`` of 0 or 1, drawn by a hash of ``doc_id``; None without any.

    A document with several labels counts by the smallest, and one that is
    repeated counts once.
    """
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("mark"))
    chosen = docs.select("doc_id").distinct().join(marks, "doc_id").orderBy(F.xxhash64(F.lit("lines"), "doc_id"), "doc_id").limit(SAMPLE)

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([line_features(text_lines(t.encode("utf-8", "replace"))).tobytes() for t in text.fillna("")], dtype=object)

    # At most SAMPLE ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "mark", features("text").alias("x"))
    rows = sample.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    good, bad = ([np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES) for r in rows if r["mark"] == k and r["x"]] for k in (1, 0))
    return train_field(good, bad) if good or bad else None


def judge_texts(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Add counts, the fixed rules' verdict, the content share and ``kept`` to every document.

    A null text has no words and goes. Without a field, all lines are content.
    ``labels`` has one character for each line with a word: ``c`` or ``b``.
    Columns of these names that ``docs`` has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", content double, labels string"

    def judged(text: str) -> tuple:
        data = text.encode("utf-8", "replace")
        words, lines = data.split(), text_lines(data)
        # Every character has one byte that is not a continuation.
        inner = data.translate(None, SPACES + bytes(range(128, 192)))
        labels = shared.value.labels(line_features(lines)) if shared.value and lines else np.ones(len(lines), np.int8)
        sizes = np.array([len(line.split()) for line in lines], np.int64)
        share = float((sizes * labels).sum() / sizes.sum()) if lines else 0.0
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        marks = "".join("bc"[k] for k in labels)
        return len(words), len(inner), symbols, len(lines) - len(set(lines)), repeated_words(words), share, marks

    @F.pandas_udf(schema)
    def judge(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judged(t) for t in text.fillna("")], columns=[*COUNTS, "content", "labels"])

    found = docs.withColumn("_judged", judge("text"))
    found = found.withColumns({c: F.col("_judged")[c] for c in (*COUNTS, "content", "labels")}).drop("_judged")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content") >= 0.5))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents with a field trained on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_texts(docs, fit_field(docs, read_table(spark, folder, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "content")

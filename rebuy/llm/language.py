"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits. One linear classifier per bit
reads hashed character-trigram frequencies of the text and predicts that bit.
Decoding picks the codeword with the smallest loss, each bit weighted by how
reliable its classifier was on documents it had not seen; a document whose two
nearest codewords are almost as near is flagged as ambiguous.

Fitting uses a bounded sample (``SAMPLE_DOCUMENTS``) that is balanced over the
languages; prediction reads every whole text where it lies, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.tables import in_split, read_table

SAMPLE_DOCUMENTS = 3000
FEATURES = 4096
BLOCK = 1 << 20
UNDETERMINED = "und"
# Digits, punctuation and white space all read as a space.
LETTERS_ONLY = bytes(c if chr(c).isalpha() and c < 128 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # features x bits
    bias: np.ndarray  # bits
    trust: np.ndarray  # bits, the weight of each bit's loss


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of the whole text, in lower case."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    data = b" " + b" ".join(words) + b" "
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data) - 2, BLOCK):
        b = np.frombuffer(data[start : start + BLOCK + 2], np.uint8).astype(np.uint32)
        grams = (b[:-2] * 1000003 + b[1:-1] * 8191 + b[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    return counts


def features(texts) -> np.ndarray:
    """Square roots of the trigram counts, scaled to unit length."""
    rows = np.sqrt(np.array([trigram_counts(t or "") for t in texts], np.float32).reshape(-1, FEATURES))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def code_book(languages: int, seed: int = 7) -> np.ndarray:
    """Codewords that lie far apart: every split up to 7 languages, else the best of random codes."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 7:
        splits = range(1, 2 ** (languages - 1))
        return np.array([[1 if i == 0 else 1 - 2 * ((s >> (i - 1)) & 1) for s in splits] for i in range(languages)])
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    trials = [rng.choice([-1, 1], (languages, bits)) for _ in range(20)]
    return max(trials, key=lambda c: -np.max(c @ c.T - np.eye(languages) * 2 * bits))


def fit_bits(x: np.ndarray, signs: np.ndarray, rounds: int = 200, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions, one per column of ``signs``, by accelerated gradient descent.

    Rows of ``x`` have unit length, for which the step size is safe.
    """
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = ahead = np.zeros((x.shape[1], signs.shape[1]), np.float32)
    for i in range(rounds):
        slope = -signs / (1 + np.exp(np.clip(signs * (x @ ahead), -30, 30))) / max(1, len(x))
        new = ahead - np.float32(2) * (x.T @ slope + np.float32(decay) * ahead)
        ahead, w = new + np.float32(i / (i + 3)) * (new - w), new
    return w[:-1], w[-1]


def fit(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from the texts and non-null ``lang`` of ``docs``.

    The sample holds about as many documents of each language, chosen by a
    hash of ``doc_id``; rows that repeat a ``doc_id`` count once and those without
    one are not drawn. Without any labelled text the model knows no language.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("lang_size"))
    # Decimals hold the product exactly for a language of any size.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 40)).cast("decimal(13,0)") * F.col("lang_size").cast("decimal(19,0)")
    keyed = labelled.select("doc_id", "lang").join(sizes, "lang").select("doc_id", "lang", draw.alias("draw")).distinct()
    # At most ``sample`` ids.
    drawn = F.broadcast(keyed.where("doc_id IS NOT NULL").orderBy("draw", "doc_id", "lang").limit(sample))

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return pd.Series([features([t])[0].astype("<f2").tobytes() for t in text])

    chosen = labelled.select("doc_id", "lang", "text").join(drawn, ["doc_id", "lang"]).select("draw", "lang", packed("text").alias("x"))
    rows = chosen.dropDuplicates(["draw"]).orderBy("draw").collect()
    if not rows:
        return LanguageModel([], np.ones((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    languages = sorted({r["lang"] for r in rows})
    x = np.array([np.frombuffer(r["x"], "<f2") for r in rows], np.float32)
    codewords = code_book(len(languages))
    signs = codewords[[languages.index(r["lang"]) for r in rows]].astype(np.float32)
    unseen = np.arange(len(rows)) % 5 == 0
    trust = np.ones(codewords.shape[1])
    if unseen.sum() and (~unseen).sum() and codewords.shape[1]:
        w, b = fit_bits(x[~unseen], signs[~unseen])
        right = ((x[unseen] @ w + b) * signs[unseen] > 0).mean(axis=0)
        trust = np.maximum(2 * right - 1, 0.05)
    w, b = fit_bits(x, signs)
    return LanguageModel(languages, codewords, w, b, trust / max(trust.mean(), 1e-9) if len(trust) else trust)


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword (of equally near ones the first language's), its share of the belief, and its lead over the runner-up."""
    loss = np.stack([(np.logaddexp(0, -c * margins) * model.trust).sum(axis=1) for c in model.codewords], axis=1)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    belief /= belief.sum(axis=1, keepdims=True)
    ranked = np.sort(belief, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)
    return loss.argmin(axis=1), ranked[:, -1], lead


def identify(docs: DataFrame, model: LanguageModel, min_lead: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every document.

    A null text, or one without any letter, is ``und`` with score 0 and not
    ambiguous; so is every text under a model that knows no language. Columns
    of these names that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        m = shared.value
        out = []
        for i in range(0, len(text), 256):
            best, score, lead = decode(m, features(text.iloc[i : i + 256]) @ m.weights + m.bias)
            out.append(pd.DataFrame({"lang_pred": [m.languages[k] for k in best], "score": score.astype(float), "ambiguous": lead < min_lead}))
        return pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "score": [], "ambiguous": []})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = F.when(has_letter, predict("text")).otherwise(unknown) if model.languages else unknown
    return docs.withColumn("_language", found).withColumns(
        {c: F.col("_language")[c] for c in ("lang_pred", "score", "ambiguous")}
    ).drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", in_split(F.col("doc_id"), 4, 2))
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told.

    Those without letters go, and those exactly between two languages; a text
    that merely quotes another language stays.
    """
    model = fit(docs.where(~in_split(F.col("doc_id"), 4, 2)))
    # A document's own columns may have the names of those that identification adds.
    found = identify(docs.select("text", F.struct("*").alias("document")), model, min_lead=0.001)
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).select("document.*")

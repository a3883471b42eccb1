r"""How far the sources of a language differ in their words.

A language keeps the terms that at least three of its documents hold. Sorted,
they become minimal transducers (``vocabulary``) of 65,536 terms each, built
side by side. All texts are then read again through these machines, which turn
words into ordinals, so counts travel as numbers. Ordinals follow the byte order
of the terms, so they also settle ties.

A term's share in a group is ``1 + floor(10^9 (count + 1) / (all + terms))``, and
two groups differ in it by ``floor((p - q)^2 / q)``. All of this is done in
integers, so results never depend on the order of rows.

The transducers in use never exceed ``MACHINE_BYTES``. A larger vocabulary takes
several passes over the texts, each with the next machines. Null texts,
languages and sources count as empty strings.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import read_table, stored
from rebuy.llm.vocabulary import Transducer, build_transducer
from rebuy.operators.ranking import rank_within

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
MACHINE_TERMS = 1 << 16
MACHINE_BYTES = 64 << 20
HELD_WORDS = 1 << 18

# Letters A-Z become small, other bytes of terms stay, all else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
MACHINE = "lang string, first binary, base long, edges binary, targets binary, before binary, ends binary, start long"


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def _counted(batches, key_columns: list[str], words_of, rows_of):
    """Count words by key over whole partitions; ``rows_of`` turns them into rows whenever many are held."""
    counts: dict = defaultdict(Counter)
    texts = (row for batch in batches for row in batch[[*key_columns, "text"]].itertuples(index=False))
    for number, row in enumerate(chain(texts, [None])):
        if row is not None:
            counts[tuple(row[:-1])].update(words_of(row[-1]))
        if row is None or number % 64 == 0 and sum(map(len, counts.values())) > HELD_WORDS:
            rows = rows_of(counts)
            counts.clear()
            if len(rows):
                yield rows


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``ordinal`` (from 0 in each language) of terms that enough documents hold."""

    def rows_of(counts) -> pd.DataFrame:
        rows = [(lang, word.decode("utf-8", "replace"), n) for (lang,), words in counts.items() for word, n in words.items()]
        return pd.DataFrame(rows, columns=["lang", "term", "documents"])

    found = docs.mapInPandas(lambda b: _counted(b, ["lang"], lambda t: set(terms_of(t)), rows_of), "lang string, term string, documents long")
    kept = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    ranked = rank_within(kept.select("lang", "term"), ["lang"], ["term"], name="ordinal")
    return stored(ranked.withColumn("ordinal", F.col("ordinal") - 1))


def build_machines(vocabulary: DataFrame, size: int = MACHINE_TERMS) -> DataFrame:
    """One transducer for every ``size`` consecutive terms of a language."""

    def build(terms: pd.DataFrame) -> pd.DataFrame:
        terms = terms.sort_values("ordinal")
        words = [t.encode() for t in terms["term"]]
        m = build_transducer(words)
        arrays = [a.tobytes() for a in (m.edges, m.targets, m.before, m.ends)]
        return pd.DataFrame([(terms["lang"].iloc[0], words[0], terms["ordinal"].iloc[0], *arrays, m.start)], columns=[c.split()[0] for c in MACHINE.split(", ")])

    return stored(vocabulary.groupBy("lang", F.expr(f"ordinal div {size}").alias("part")).applyInPandas(build, MACHINE))


def _passes(machines: DataFrame, most: int) -> list[list]:
    """Machines by (``lang``, ``base``), dealt to passes of at most ``most`` bytes each (or of one machine)."""
    sizes = machines.select("lang", "base", sum(F.octet_length(c) for c in ("edges", "targets", "before", "ends")).alias("size"))
    passes, room = [], 0
    for r in sizes.orderBy("lang", "base").collect():
        if r["size"] > room:
            passes.append([])
            room = most
        passes[-1].append(r)
        room -= r["size"]
    return passes


def recount(docs: DataFrame, machines: DataFrame, most: int = MACHINE_BYTES) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``count`` of every kept term where it occurs."""

    def one_pass(span: list) -> DataFrame:
        low, high = [F.struct(F.lit(r["lang"]).alias("lang"), F.lit(r["base"]).alias("base")) for r in (span[0], span[-1])]
        held: dict = defaultdict(list)
        for r in machines.where(F.struct("lang", "base").between(low, high)).orderBy("lang", "base").collect():
            arrays = [np.frombuffer(r[c], np.int64) for c in ("edges", "targets", "before")]
            held[r["lang"]].append((bytes(r["first"]), r["base"], Transducer(*arrays, np.frombuffer(r["ends"], bool), r["start"])))
        shared = docs.sparkSession.sparkContext.broadcast(dict(held))

        def rows_of(counts) -> pd.DataFrame:
            rows: dict = {"lang": [], "source": [], "ordinal": [], "count": []}
            for (lang, source), words in counts.items():
                machines_of_lang, by_machine = shared.value.get(lang, []), defaultdict(list)
                firsts = [first for first, _, _ in machines_of_lang]
                for word in words:
                    by_machine[bisect_right(firsts, word) - 1].append(word)
                for i, (_, base, machine) in enumerate(machines_of_lang):
                    ordinals = machine.ordinals(by_machine[i])
                    known = np.flatnonzero(ordinals >= 0).tolist()
                    rows["lang"] += [lang] * len(known)
                    rows["source"] += [source] * len(known)
                    rows["ordinal"] += (ordinals[known] + base).tolist()
                    rows["count"] += [words[by_machine[i][k]] for k in known]
            return pd.DataFrame(rows)

        return docs.mapInPandas(lambda b: _counted(b, ["lang", "source"], terms_of, rows_of), "lang string, source string, ordinal long, count long")

    empty = docs.select("lang", "source", F.lit(0).cast("long").alias("ordinal"), F.lit(0).cast("long").alias("count")).limit(0)
    found = reduce(DataFrame.unionByName, map(one_pass, _passes(machines, most)), empty)
    return stored(found.groupBy("lang", "source", "ordinal").agg(F.sum("count").alias("count")))


def _share():
    """A term's share in parts of 10^9, from ``count``, ``words`` and ``terms``; exact at any size."""
    return F.expr("1 + (1000000000BD * (count + 1)) div (words + terms)")


def _difference(p: str, q: str):
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def pair_divergences(shares: DataFrame) -> DataFrame:
    """Sum the differences between all sources of a language over rows of (``lang``, ``shares`` by source number)."""

    def add_up(batches):
        sums: dict = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang")["shares"]:
                p = np.stack(rows.to_list()).astype(np.int64)
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for number in range(p.shape[1]):
                    q = p[:, number, None]
                    total[:, number] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            of, to = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pd.DataFrame({"lang": lang, "of": of, "to": to, "value": total[of, to]})

    sums = shares.mapInPandas(add_up, "lang string, of int, to int, value long")
    return sums.groupBy("lang", "of", "to").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, machine_terms: int = MACHINE_TERMS, machine_bytes: int = MACHINE_BYTES) -> DataFrame:
    """Rank, for each language and source, the other sources and the terms by how far it differs.

    ``part`` is ``pair`` (``item`` is another source) or ``term`` (``item`` is a
    term that the source uses more than its language does, up to rank ``top``).
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary = kept_terms(docs, least)
    counts = recount(docs, build_machines(vocabulary, machine_terms), machine_bytes)

    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    words = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["words", "terms"])
    groups = stored(groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "number", "ordinal", "count", _share().alias("p"))

    # All sources of a language in order, with the share of a term that they lack.
    lacking = groups.withColumn("count", F.lit(0)).select("lang", "source", "number", F.when(F.col("words") + F.col("terms") > 0, _share()).otherwise(1).alias("p"))
    sources = lacking.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("number", "source", "p"))).alias("sources"))
    found = shares.groupBy("lang", "ordinal").agg(F.map_from_entries(F.collect_list(F.struct("number", "p"))).alias("found"))
    by_term = found.join(sources, "lang").select("lang", F.transform("sources", lambda s: F.coalesce(F.col("found")[s["number"]], s["p"])).alias("shares"))
    # A row of equal shares adds nothing, but names every source of a language without terms.
    level = sources.select("lang", F.transform("sources", lambda s: F.lit(1).cast("long")).alias("shares"))
    name = lambda number: F.col("sources")[F.col(number)]["source"]
    pairs = pair_divergences(by_term.unionByName(level)).join(sources, "lang").select("lang", name("of").alias("source"), F.lit("pair").alias("part"), name("to").alias("item"), "value")

    of_lang = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("count"))
    totals = groups.groupBy("lang").agg(F.sum("words").alias("words"), F.max("terms").alias("terms"))
    of_lang = of_lang.join(totals, "lang").select("lang", "ordinal", _share().alias("q"))
    order = Window.partitionBy("lang", "source")
    telling = shares.join(of_lang, ["lang", "ordinal"]).where("p > q").select("lang", "source", "ordinal", _difference("p", "q").alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "ordinal"))).where(F.col("rank") <= top)
    telling = telling.join(vocabulary, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    return pairs.withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "item"))).unionByName(telling)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the sources of all documents."""
    return audit_sources(read_table(spark, folder, "documents"))

"""Allow and block rules for URLs, looked up in Bloom filter cascades.

A rule names a host with all its subdomains and the start of a path. A page
can only match a few keys: the ends of its host, each with a path prefix as
long as some rule's. Those keys of all pages are the universe. The first Bloom
filter of a cascade holds the listed keys, the next one the keys of the
universe that the first lets through by mistake, the next the listed keys that
the second holds by mistake, and so on until none is left. For every key of the
universe the cascade then answers exactly, and pages are judged where they lie,
without a join.

The first filter is sized so that about as many keys pass by mistake as are
listed. The cascade's size thus follows the list of rules, not the pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys, independent for each salt."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class BloomFilter:
    """A set of 64-bit keys that may also hold others, at about the given rate."""

    def __init__(self, keys: np.ndarray, rate: float, salt: int):
        self.probes = max(1, round(-np.log2(rate)))
        self.bits = np.zeros(max(64, int(len(keys) * self.probes / np.log(2)) + 1), bool)
        self.salt = salt
        for place in self._places(keys):
            self.bits[place] = True

    def _places(self, keys: np.ndarray):
        return (_mixed(keys, 64 * self.salt + i) % np.uint64(len(self.bits)) for i in range(self.probes))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in self._places(keys):
            found &= self.bits[place]
        return found


@dataclass(frozen=True)
class Cascade:
    levels: list[BloomFilter]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """True for listed keys; exact for every key of the universe it was built for."""
        depth, passing = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
        for level in self.levels:
            passing &= level.holds(keys)
            depth += passing
        return depth % 2 == 1


def build_cascade(listed: np.ndarray, universe: DataFrame) -> Cascade:
    """A cascade for ``listed`` keys, exact over the column ``key`` of ``universe``.

    One pass over the universe finds the mistakes of the first filter; their
    expected number is that of the listed keys, so the later levels are built
    from two short lists.
    """
    listed = np.unique(np.asarray(listed, np.int64))
    if not len(listed):
        return Cascade([])
    size = universe.count()
    levels = [BloomFilter(listed, min(0.5, len(listed) / max(size, 1)), 0)]
    first = universe.sparkSession.sparkContext.broadcast(levels[0])

    @F.pandas_udf("boolean")
    def passes(key: pd.Series) -> pd.Series:
        return pd.Series(first.value.holds(key.to_numpy()))

    passed = universe.where(passes("key")).select("key").distinct().collect()
    wrong = np.setdiff1d(np.array([r["key"] for r in passed], np.int64), listed)
    inside, outside = wrong, listed
    while len(inside):
        levels.append(BloomFilter(inside, 0.5, len(levels)))
        inside, outside = outside[levels[-1].holds(outside)], inside
    return Cascade(levels)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, rules) -> Column:
    """The keys that a page can match, longest first and then by longest host."""
    shapes = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    labels = F.split(host, r"\.")
    keys = []
    for count, length in shapes:
        end = F.array_join(F.slice(labels, -count, count), ".")
        key = F.struct((-F.length(end) - length).alias("order"), (-F.length(end)).alias("host"), F.concat(end, path.substr(1, length)).alias("key"))
        keys.append(F.when((F.size(labels) >= count) & (F.length(path) >= length) & (host != ""), key))
    return F.transform(F.array_sort(F.array_compact(F.array(*keys))), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules=RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the
    page, being on no list, is allowed; so is one whose url is null or has no
    ``://``. Columns of these names that ``pages`` already has are replaced.
    """
    host, path = split_url(F.col(url))
    keyed = pages.withColumns({"host": host, "path": path})
    if not rules:
        return keyed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    spark = pages.sparkSession
    keyed = keyed.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), rules))
    universe = keyed.select(F.explode("_keys").alias("name")).distinct().select(F.xxhash64("name").alias("key"))
    hashed = spark.createDataFrame([(h + p, v) for h, p, v in rules], "name string, verdict string").select("verdict", F.xxhash64("name").alias("key")).collect()
    cascades = spark.sparkContext.broadcast(
        {v: build_cascade([r["key"] for r in hashed if r["verdict"] == v], universe) for v in (ALLOW, BLOCK)}
    )

    @F.pandas_udf("place int, verdict string")
    def look_up(keys: pd.Series) -> pd.DataFrame:
        sizes = keys.map(len).to_numpy()
        flat = np.concatenate([np.zeros(0, np.int64), *keys]).astype(np.int64)
        allowed, blocked = cascades.value[ALLOW].holds(flat), cascades.value[BLOCK].holds(flat)
        row, begin = np.repeat(np.arange(len(keys)), sizes), np.cumsum(sizes) - sizes
        hits = np.flatnonzero(allowed | blocked)
        rows, first = np.unique(row[hits], return_index=True)
        out = pd.DataFrame({"place": np.zeros(len(keys), np.int32), "verdict": ALLOW})
        out.loc[rows, "place"] = (hits[first] - begin[rows] + 1).astype(np.int32)
        out.loc[rows, "verdict"] = np.where(blocked[hits[first]], BLOCK, ALLOW)
        return out

    found = keyed.withColumn("_found", look_up(F.transform("_keys", lambda k: F.xxhash64(k))))
    rule = F.when(F.col("_found.place") > 0, F.get("_keys", F.col("_found.place") - 1))
    return found.withColumns({"rule": rule, "verdict": F.col("_found.verdict")}).drop("_keys", "_found")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides over every page, and how."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")

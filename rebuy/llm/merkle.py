"""A Merkle manifest of a dataset, kept as an append log in postorder.

Every row becomes a leaf, the leaves of a source form a tree whose nodes have
up to 16 children, and the sources' roots form a last tree above them. A
builder takes an aligned range of 4096 leaves and writes each node as soon as
it is complete, so its segment of the log is in postorder. All nodes below a
leaf's position are known from counting alone: ``position`` gives the place of
any node in closed form, which is how proofs find siblings without an index.

Builders work side by side. Their roots are the leaves of the next round, so a
tree of n leaves takes about log(n) / log(4096) rounds, and no task holds more
than 4096 leaves, whatever share of the rows one source has.

Rows may repeat and hold nulls; equal rows are equal leaves. An empty table has
an empty manifest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.tables import document_columns, in_split, read_table, stored
from rebuy.operators.ranking import rank_within

WIDTH = 16
LEVELS = 3  # of nodes that one builder writes above its leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PATHS = "tree string, block long, before array<string>, after array<string>, subroot string, root string"


def position(last: int, level: int) -> int:
    """Place in postorder, from 0, of the node of ``level`` whose last leaf is number ``last``.

    Before leaf n come the n earlier leaves and one node for every full run of
    16, 256, ... of them; a leaf's own ancestors follow it level by level.
    """
    place = last + level
    while last:
        last //= WIDTH
        place += last
    return place


def node_hash(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def write_segment(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` up to ``height``, in the order in which they are completed."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < WIDTH and number < len(leaves):
                break
            node = node_hash(run)
            run.clear()
            log.append(node)
    return log


def segment_height(leaves: int, block: int, levels: int) -> int:
    """Levels that a builder adds: a tree's only block stops at its root, any other fills its range."""
    height = 0
    while leaves > WIDTH**height:
        height += 1
    return levels if block else height


def sibling_runs(log: list[str], leaves: int, height: int) -> list[list[str]]:
    """Per level, the texts of all runs of children, read from the log by position."""
    levels = []
    for level in range(height):
        size, count = WIDTH**level, -(-leaves // WIDTH**level)
        nodes = [log[position(min((i + 1) * size, leaves) - 1, level)] for i in range(count)]
        levels.append(["".join(nodes[i : i + WIDTH]) for i in range(0, count, WIDTH)])
    return levels


def path_steps(runs: list[list[str]], leaf: int) -> list[tuple[str, str]]:
    """(digests before, digests after) the leaf's ancestor in its run, from the leaf upwards."""
    steps = []
    for level in runs:
        at = 64 * (leaf % WIDTH)
        leaf //= WIDTH
        steps.append((level[leaf][:at], level[leaf][at + 64 :]))
    return steps


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that ``leaf`` and its siblings give."""
    for before, after in steps:
        leaf = node_hash([before, leaf, after])
    return leaf


@dataclass(frozen=True)
class Tree:
    """Trees by name: numbered leaves, and per round the log segments of all builders."""

    leaves: DataFrame  # tree, number, digest and the columns that came with the leaves
    rounds: list[DataFrame]  # tree, block, leaves, log
    roots: DataFrame  # tree, digest
    levels: int  # of nodes above the leaves of a builder


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_trees(leaves: DataFrame, order: list[Column], levels: int = LEVELS) -> Tree:
    """One tree for each value of ``tree`` over ``digest`` in the given order; equal keys go by digest."""
    ranked = rank_within(leaves, ["tree"], [*order, F.col("digest").asc()], name="number")
    ranked = stored(ranked.withColumn("number", F.col("number") - 1))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        digests = rows.sort_values("number")["digest"].tolist()
        log = write_segment(digests, segment_height(len(digests), key[1], levels))
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "leaves": [len(digests)], "log": [log]})

    rounds, below = [], ranked.select("tree", "number", "digest")
    while True:
        blocks = below.withColumn("block", F.expr(f"number div {WIDTH**levels}")).groupBy("tree", "block")
        rounds.append(stored(blocks.applyInPandas(build, "tree string, block long, leaves long, log array<string>")))
        below = rounds[-1].select("tree", F.col("block").alias("number"), F.element_at("log", -1).alias("digest"))
        if not below.where("number > 0").take(1):
            return Tree(ranked, rounds, below.select("tree", "digest"), levels)


def log_nodes(tree: Tree) -> DataFrame:
    """The append log itself: ``tree``, ``position``, ``level`` and ``digest`` of every node."""
    parts, levels = [], tree.levels
    for number, segments in enumerate(tree.rounds):
        base = number * levels

        def nodes(batches, base=base):
            for batch in batches:
                rows = []
                for name, block, leaves, log in batch.itertuples(index=False):
                    # Above the first round, a segment's leaves are nodes of the round before.
                    for level in range(1 if base else 0, segment_height(leaves, block, levels) + 1):
                        for i in range(-(-leaves // WIDTH**level)):
                            last = min((i + 1) * WIDTH**level, leaves) - 1
                            rows.append((name, (block * WIDTH**levels + last + 1) * WIDTH**base - 1, level + base, log[position(last, level)]))
                yield pd.DataFrame(rows, columns=["tree", "last", "level", "digest"])

        parts.append(segments.mapInPandas(nodes, "tree string, last long, level int, digest string"))
    sizes = tree.leaves.groupBy("tree").agg(F.count("*").alias("size"))
    last = F.least("last", F.col("size") - 1)
    place = sum((F.shiftright(last, 4 * k) for k in range(1, 16)), last + F.col("level"))
    return reduce(DataFrame.unionByName, parts).join(sizes, "tree").select("tree", place.alias("position"), "level", "digest")


def _with_paths(rows: DataFrame, segments: DataFrame, levels: int, above: DataFrame, finish, schema: str) -> DataFrame:
    """Give ``finish`` every leaf of ``rows`` (``tree``, ``number``, ...) with its steps to the top.

    ``above`` holds, per ``tree`` and ``block``, the steps from the block's root
    on. Each call sees one block: at most 4096 numbers and one log segment.
    """
    logs = segments.join(above, ["tree", "block"]).groupBy("tree", "block")

    def lead(key: tuple, leaves: pd.DataFrame, log: pd.DataFrame) -> pd.DataFrame:
        segment = log.iloc[0]
        runs = sibling_runs(segment["log"], segment["leaves"], segment_height(segment["leaves"], key[1], levels))
        upper = list(zip(segment["before"], segment["after"]))
        return finish(leaves, [path_steps(runs, n % WIDTH**levels) + upper for n in leaves["number"]], segment)

    return rows.withColumn("block", F.expr(f"number div {WIDTH**levels}")).groupBy("tree", "block").cogroup(logs).applyInPandas(lead, schema)


def _paths(tree: pd.Series, block, paths: list, subroot, root) -> pd.DataFrame:
    steps = {"before": [[b for b, _ in p] for p in paths], "after": [[a for _, a in p] for p in paths]}
    return pd.DataFrame({"tree": tree, "block": block, **steps, "subroot": subroot, "root": root})


def _down(tree: Tree, above: DataFrame) -> DataFrame:
    """Carry the steps above each tree's root down to the roots of its first builders."""

    def finish(leaves: pd.DataFrame, paths: list, segment: pd.Series) -> pd.DataFrame:
        return _paths(leaves["tree"], leaves["number"], paths, segment["subroot"], segment["root"])

    for below, segments in reversed(list(zip(tree.rounds, tree.rounds[1:]))):
        numbers = below.select("tree", F.col("block").alias("number"))
        above = stored(_with_paths(numbers, segments, tree.levels, above, finish, PATHS))
    return above


def build_manifest(docs: DataFrame, claim: Column | None = None, levels: int = LEVELS) -> tuple[Tree, Tree]:
    """The trees of all sources, and the tree of their roots, which has no name.

    ``claim`` is the digest that ``prove`` folds instead of a row's own, where it is not null.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    claim = F.lit(None).cast("string") if claim is None else claim
    leaves = document_columns(docs).select("doc_id", name.alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("digest"), claim.alias("claim"))
    sources = build_trees(leaves, [F.col("doc_id").asc()], levels)
    roots = sources.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    return sources, build_trees(roots, [F.col("name").asc()], levels)


def prove(sources: Tree, top: Tree) -> DataFrame:
    """Each row's proof, and the root that its digest or claim gives with it.

    ``siblings`` holds the digests of the proof from left to right and level by
    level, as one text.
    """
    no_steps = F.array().cast("array<string>")
    start = top.roots.select("tree", F.lit(0).cast("long").alias("block"), no_steps.alias("before"), no_steps.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def named(leaves: pd.DataFrame, paths: list, segment: pd.Series) -> pd.DataFrame:
        return _paths(leaves["name"], 0, paths, leaves["digest"], segment["root"])

    def proven(rows: pd.DataFrame, paths: list, segment: pd.Series) -> pd.DataFrame:
        claims = rows["claim"].where(rows["claim"].notna(), rows["digest"])
        siblings = ["".join(text for step in path for text in step) for path in paths]
        folded = [fold(leaf, path) for leaf, path in zip(claims, paths)]
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": segment["subroot"], "root": segment["root"], "siblings": siblings, "folded_root": folded})

    above = stored(_with_paths(top.leaves, top.rounds[0], top.levels, _down(top, start), named, PATHS))
    schema = f"doc_id {dict(sources.leaves.dtypes)['doc_id']}, leaf string, subroot string, root string, siblings string, folded_root string"
    return _with_paths(sources.leaves, sources.rounds[0], sources.levels, _down(sources, above), proven, schema)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest's root; a fifth of them have their capitals lowered first."""
    docs = read_table(spark, folder, "documents")
    lowered = leaf_digest(*[F.translate("text", A_TO_Z, A_TO_Z.lower()) if f == "text" else F.col(f) for f in FIELDS])
    proofs = prove(*build_manifest(docs, F.when(in_split(F.col("doc_id"), 5, 0), lowered)))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

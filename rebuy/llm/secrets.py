r"""Credentials in text, told from copied examples by who holds them.

Patterns find the certain kinds (``BASE_KINDS``) and, as kind ``owned``, long
mixed strings that only look like a credential. A real credential lives with
one owner, while an example from a manual is copied far and wide. So every
candidate is hashed, and the distinct owners of each hash are counted over the
whole corpus. Candidates of one owner count as live, however often that owner
repeats them; ``owned`` ones are reported only then. Where the documents name
their repositories, a live candidate must also be in only a few of those. The
certain kinds are always reported, whatever their owners.

Offsets count code points, and ends are exclusive. The text is split by each
pattern, and running sums over the lengths of gaps and matches give every
match's place, so all of the work is built-in SQL functions and only spans,
never texts, are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import document_columns, read_table, stored

# Kind, pattern, the group that holds the secret, and its least length.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # Runs that are too short never hold a longer match, so the length can stand in these patterns.
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
# 20 or more letters, digits, _ and -, with both a letter and a digit; neither an access key nor all hexadecimal.
OWNED = ("owned", r"(?<![A-Za-z0-9_-])(?!AKIA|[0-9a-f]+(?![A-Za-z0-9_-]))(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20)
KINDS = (*BASE_KINDS, OWNED)
MAX_REPOSITORIES = 3
MASK = "[SECRET]"


def _matches(number: int, pattern: str, group: int) -> Column:
    """All matches in ``text`` as structs of kind number, order, gap before it, length and secret."""
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split("text", pattern, -1), lambda x: F.length(x))
    zipped = F.arrays_zip(whole.alias("whole"), secret.alias("secret"), F.slice(gaps, 1, F.size(whole)).alias("gap"))
    return F.transform(
        zipped,
        lambda m, i: F.struct(
            F.lit(number).alias("kind"), i.alias("n"), m["gap"].alias("gap"), F.length(m["whole"]).alias("length"), m["secret"].alias("secret")
        ),
    )


def find_secrets(docs: DataFrame, repository: str | None = None, owner: str = "source", max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash`` and its sorted ``spans``.

    A span has ``start``, ``kind`` (its number in ``KINDS``), ``end``, ``clear``
    (the end of the spans before it), ``repositories``, ``owners`` and ``live``.
    Without a column ``repository``, all that an owner has is one repository.
    A null text is read as empty; a null owner or repository counts as one of
    its own. A text without secrets has an empty array.
    """
    held = stored(
        docs.select(
            "doc_id",
            F.coalesce("text", F.lit("")).alias("text"),
            (F.xxhash64(F.col(repository).isNull(), repository) if repository else F.lit(0).cast("long")).alias("repository"),
            F.xxhash64(F.col(owner).isNull(), owner).alias("owner"),
        ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", F.xxhash64("text").alias("text_hash"), F.concat(*[_matches(n, k[1], k[2]) for n, k in enumerate(KINDS)]).alias("matches"))
    )
    order = Window.partitionBy("row", "kind").orderBy("n")
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind") + 1)
    candidates = (
        held.select("row", "repository", "owner", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(order))
        .where(F.length("secret") >= least)
        .select("row", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", F.sha2("secret", 256).alias("secret"))
    )
    spread = (
        candidates.select("secret", "owner", "repository").distinct()
        .groupBy("secret", "owner").agg(F.count("*").alias("n"))
        .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    judged = candidates.join(spread, "secret").withColumn("live", (F.col("owners") == 1) & (F.col("repositories") <= max_repositories))
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    reported = judged.where((F.col("kind") < len(BASE_KINDS)) | F.col("live")).withColumn("clear", F.coalesce(F.max("end").over(before), F.lit(0)))
    span = F.struct("start", "kind", "end", "clear", "repositories", "owners", "live")
    spans = reported.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.from_json(F.lit("[]"), spans.schema["spans"].dataType)
    return held.join(spans, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def _is_kind(number: int, span: Column) -> Column:
    return span["kind"] == number


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, places, and how many are live or copied examples."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", lambda s: test(s))).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(partial(_is_kind, n)).alias(f"n_{kind[0]}") for n, kind in enumerate(BASE_KINDS)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All of the documents, with every reported secret in their texts replaced by ``MASK``."""
    spans = find_secrets(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("id"), "text_hash", "spans").dropDuplicates(["id", "text_hash"])
    texts = document_columns(docs)
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    text = F.col("text")
    pieces = F.transform(
        F.filter("spans", lambda s: s["end"] > s["clear"]),
        lambda s: F.when(s["start"] >= s["clear"], F.concat(text.substr(s["clear"].cast("int") + 1, (s["start"] - s["clear"]).cast("int")), F.lit(MASK))).otherwise(F.lit("")),
    )
    rest = text.substr(F.array_max(F.transform("spans", lambda s: s["end"])).cast("int") + 1, F.length(text))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return joined.withColumn("text", masked).withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))).select(*texts.columns)

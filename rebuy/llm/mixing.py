r"""Mix sources of text to target weights, exactly and repeatably.

Every document gets a random key that is a hash of what it holds, so reruns
agree. The documents are range-sorted by source and key, and running totals of
their sizes tell where each one begins in its source. A source's budget is
spent on whole passes over it, then on its documents in key order up to the
exact word at which the budget ends.

Sizes are numbers of words, ``[^\x20\x09-\x0D]+``. Only sizes and keys are
sorted; texts stay where they are. The totals of a source come from slices
of bounded size, so a source may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import document_columns, read_table
from rebuy.operators.ranking import running_totals

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``number``, ``target`` and ``budget`` to a table of (``source``, ``source_size``), one row per source.

    Sources in order of code points, null last, take the weights in turn. They
    share the sum of all sizes; none gets more than ``max_passes`` times its
    size, and what it leaves is shared by the others. In order of size per
    weight the sources that hit this bound come first, so running sums find
    them all at once.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), "number")
    everything = Window.partitionBy()
    share = F.col("weight") * F.col("left") / F.col("open")
    return (
        sizes.withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("bound", F.col("source_size") * float(max_passes))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.sum("bound").over(by_bound) + F.col("bound"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_bound) + F.col("weight"))
        .withColumn("full", F.col("bound") <= share)
        .withColumn("rate", F.min(F.when(~F.col("full"), F.struct(F.col("bound") / F.col("weight"), "number", (F.col("left") / F.col("open")).alias("rate")))).over(everything)["rate"])
        .withColumn("target", F.when(F.col("full"), F.col("bound")).otherwise(F.col("weight") * F.col("rate")))
        .select("source", "source_size", "number", "target", F.round("target").cast("long").alias("budget"))
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """Add two independent hashes of a document's id, source and text."""
    held = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("source").isNull(), F.col("source"), F.col("text")]
    return docs.withColumns({"key": F.xxhash64(F.lit("mix"), *held), "key2": F.xxhash64(*held)})


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """What the mix takes of each document, as one row per distinct (``doc_id``, ``source``, ``text``).

    ``copies`` is the number of such rows, ``size`` the words of one, ``begin``
    where the first begins in its source, ``passes`` the whole passes over the
    source and ``rest`` the words that its last pass takes. ``key`` and ``key2``
    identify the row. A null text has no words, and null is a source of its own.
    """
    sized = (
        _keyed(docs)
        .select("doc_id", "source", "key", "key2", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("key", "key2", "doc_id", "source", "size")
        .agg(F.count("*").alias("copies"))
        .withColumn("words", F.col("size") * F.col("copies"))
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_passes)
    numbered = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = running_totals(numbered, ["number"], ["key", "key2"], ["words"])
    return placed.select(
        "doc_id", "source", "key", "key2", "size", "copies", "source_size", "target",
        (F.col("cum_words") - F.col("words")).alias("begin"),
        F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0).alias("passes"),
        F.when(F.col("source_size") > 0, F.expr("budget % source_size")).otherwise(0).alias("rest"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    rows = plan.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    begin = F.col("begin") + (F.col("copy") - 1) * F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - begin))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + part).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: documents as often as it takes them, the last of each source cut at its budget's end.

    Documents without words carry no weight; they stay, once each.
    """
    plan = plan_mix(docs).select(
        "key", "key2", "size", "copies", (F.col("passes") * F.col("size") * F.col("copies") + F.greatest(F.lit(0), F.least(F.col("size") * F.col("copies"), F.col("rest") - F.col("begin")))).alias("taken")
    ).where("size = 0 OR taken > 0")
    texts = _keyed(document_columns(docs)).dropDuplicates(["key", "key2"])
    whole = F.when(F.col("size") > 0, F.expr("taken div size")).otherwise(F.col("copies"))
    part = F.when(F.col("size") > 0, F.expr("taken % size")).otherwise(0)
    words = F.concat(F.array_repeat(F.col("size"), whole.cast("int")), F.filter(F.array(part), lambda n: n > 0))
    # Possessive repeats: the first n words with the white space before them, without backtracking.
    first = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("words").cast("string"), F.lit("}+"))
    cut = F.regexp_substr("text", F.col("first"))
    repeated = texts.join(plan, ["key", "key2"]).withColumn("words", F.explode(words)).withColumn("first", first)
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text"))
    return repeated.withColumn("n_chars", F.when(F.col("words") < F.col("size"), F.length(text).cast("long")).otherwise(F.col("n_chars"))).withColumn("text", text).select("doc_id", "text", "lang", "source", "n_chars")

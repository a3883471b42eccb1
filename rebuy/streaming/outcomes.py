"""Follow delivered scores until the customer buys.

Scores and shop lines arrive as two streams, in any order and any number of
times. Both are keyed by customer, and a lasting state for each customer holds
the latest score per (cutoff, model) and the earliest repeat purchase of every
day. That is all a score delivered later, or a line landed later, can need, so
the state is bounded by the days of history, not by the number of lines.

Each micro-batch reduces its lines to one time per customer and day before the
shuffle, so an account with a large share of all lines costs no more there than
any other. Changed outcomes go into a log keyed by batch: a batch that is
repeated after a failure writes the same folder again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rebuy.functions.dates import epoch_micros, from_epoch_micros, midnight, whole_days
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.snapshots import is_label_line
from rebuy.schema import HORIZON_DAYS
from rebuy.streaming.activity import change_log_writer, landed_lines, start_on_trigger, stream_path

SCORES_DDL = "CustomerID bigint, Cutoff_Date date, Model string, Purchase_Probability double, scored_at timestamp_ntz"
EVENT_DDL = "CustomerID bigint, Cutoff bigint, Model string, Purchase_Probability double, at bigint"
OUTCOME_DDL = "CustomerID bigint, Cutoff bigint, Model string, Purchase_Probability double, First_Purchase bigint"
DAY = 86_400_000_000  # microseconds


def first_purchase(times: list[int], cutoff: int, horizon_days: int = HORIZON_DAYS) -> int | None:
    """The earliest time after ``cutoff`` (a midnight) and within the horizon."""
    found = [t for t in times if cutoff < t <= cutoff + horizon_days * DAY]
    return min(found, default=None)


def earliest_per_day(times) -> dict[tuple[int, bool], int]:
    """Per day its earliest time after 00:00, and 00:00 itself, which belongs to cutoffs of earlier days only."""
    found: dict[tuple[int, bool], int] = {}
    for t in times:
        key = (t // DAY, t % DAY == 0)
        found[key] = min(t, found.get(key, t))
    return found


def reduce_purchases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the purchases of a batch of rows that can be the first after some cutoff."""
    for batch in batches:
        day, midnight = batch["at"] // DAY, batch["at"] % DAY == 0
        yield batch.loc[batch.groupby([batch["CustomerID"], day, midnight])["at"].idxmin()]


def follow_customer(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a customer's events to the state and return the outcomes that they change."""
    held = json.loads(state.get[0]) if state.exists else {"times": [], "scores": []}
    times = earliest_per_day(held["times"])
    scores = {(cutoff, model): (at, chance) for cutoff, model, at, chance in held["scores"]}
    before = {k: (chance, first_purchase(held["times"], k[0])) for k, (_, chance) in scores.items()}
    for batch in events:
        purchases = batch["Model"].isna()
        for k, t in earliest_per_day(batch["at"][purchases].tolist()).items():
            times[k] = min(t, times.get(k, t))
        rows = batch[~purchases]
        for cutoff, model, chance, at in zip(rows["Cutoff"].tolist(), rows["Model"], rows["Purchase_Probability"].tolist(), rows["at"].tolist()):
            scores[int(cutoff), model] = max((at, chance), scores.get((int(cutoff), model), (at, chance)))
    kept = sorted(times.values())
    state.update((json.dumps({"times": kept, "scores": [[*k, *v] for k, v in scores.items()]}),))
    after = {k: (chance, first_purchase(kept, k[0])) for k, (_, chance) in scores.items()}
    changed = [(key[0], *k, *v) for k, v in after.items() if before.get(k) != v]
    if changed:
        yield pd.DataFrame(changed, columns=[c.split()[0] for c in OUTCOME_DDL.split(", ")]).astype({"First_Purchase": "Int64"})


def start_score_outcomes(
    spark: SparkSession,
    scores_source: str,
    lines_source: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``score_outcomes`` current; a restart goes on from its checkpoint."""
    reader = spark.readStream.schema(SCORES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scores = reader.parquet(stream_path(spark, scores_source)).where("Purchase_Probability IS NOT NULL")
    scored = scores.select(
        "CustomerID",
        epoch_micros(midnight(F.col("Cutoff_Date"))).alias("Cutoff"),
        "Model",
        "Purchase_Probability",
        epoch_micros(F.col("scored_at")).alias("at"),
    )
    clean = clean_lines(landed_lines(spark, lines_source, max_files_per_trigger))
    bought = clean.where(is_label_line(F.col("InvoiceNo"), F.col("Quantity"))).select(
        "CustomerID",
        F.lit(None).cast("bigint").alias("Cutoff"),
        F.lit(None).cast("string").alias("Model"),
        F.lit(None).cast("double").alias("Purchase_Probability"),
        epoch_micros(F.col("InvoiceDate")).alias("at"),
    )
    events = scored.unionByName(bought.mapInPandas(reduce_purchases, EVENT_DDL))
    outcomes = events.groupBy("CustomerID").applyInPandasWithState(
        follow_customer, OUTCOME_DDL, "held string", "update", GroupStateTimeout.NoTimeout
    )
    writer = outcomes.writeStream.outputMode("update").foreachBatch(change_log_writer(f"{state_dir}/outcomes_log"))
    return start_on_trigger(writer.option("checkpointLocation", f"{state_dir}/checkpoint"), available_now)


def score_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The outcome table: each score's latest state."""
    keys = ["CustomerID", "Cutoff", "Model"]
    log = spark.read.schema(f"{OUTCOME_DDL}, batch bigint").parquet(f"{state_dir}/outcomes_log")
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch", "Purchase_Probability", "First_Purchase")).alias("o"))
    cutoff, first = from_epoch_micros(F.col("Cutoff")), from_epoch_micros(F.col("o.First_Purchase"))
    return latest.select(
        "CustomerID",
        F.to_date(cutoff).alias("Cutoff_Date"),
        "Model",
        F.col("o.Purchase_Probability").alias("Purchase_Probability"),
        first.alias("First_Purchase"),
        whole_days(cutoff, first).alias("Days_To_Purchase"),
    )

"""How model inputs move: between live and final snapshots, and between training and test dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.dates import midnight
from rebuy.functions.metrics import differs
from rebuy.operators.ranking import running_totals
from rebuy.operators.snapshots import KEYS, facts_of_windows, windowed_invoices, windowed_products
from rebuy.schema import LOOKBACK_DAYS, MODEL_FEATURES

BANDS = 10
LEAST_SHARE = 0.0001


def late_data_skew(
    clean: DataFrame, cutoffs: list[dt.date], lookback_days: int = LOOKBACK_DAYS, features: list[str] = MODEL_FEATURES
) -> DataFrame:
    """Compare each snapshot as known on its date with the final one, per feature.

    Both versions come from one scan: a line that had landed by its cutoff counts
    for the known snapshot too. Labels play no part, so only the observation
    window is read.
    """
    # All that a snapshot needs of a load time is the number of cutoffs that it comes too late for.
    lateness = sum((F.col("loaded_at") > midnight(F.lit(c))).cast("int") for c in cutoffs)
    loads = clean.withColumn("late_for", F.coalesce(lateness, F.lit(len(cutoffs))))
    invoices = windowed_invoices(loads, cutoffs, lookback_days, horizon_days=0, keep=("late_for",))
    products = windowed_products(loads, cutoffs, lookback_days, keep=("late_for",))
    place = F.array_position(F.array(*map(F.lit, sorted(cutoffs))), F.col("Cutoff_Date"))
    on_time = F.col("late_for") < place
    versions = F.when(on_time, F.array(F.lit("final"), F.lit("known"))).otherwise(F.array(F.lit("final")))
    both_versions = lambda rows: rows.withColumn("Version", F.explode(versions))
    facts = facts_of_windows(both_versions(invoices), both_versions(products), [*KEYS, "Version"], lookback_days)

    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col("Version") == version, F.col(column).cast("double")))

    both = facts.groupBy(*KEYS).agg(
        F.bool_or(F.col("Version") == "known").alias("known"),
        *[of(v, f).alias(f"{v}_{f}") for f in features for v in ("known", "final")],
    )
    known = F.col("known")
    totals = both.groupBy("Cutoff_Date").agg(
        F.count(F.lit(1)).alias("Final_Customers"),
        F.count_if(~known).alias("Missing_Customers"),
        *[
            F.struct(
                F.lit(f).alias("Feature"),
                F.count_if(known & differs(F.col(f"known_{f}"), F.col(f"final_{f}"))).alias("Changed_Customers"),
                F.avg(F.when(known, F.col(f"known_{f}"))).alias("Mean_Known"),
                F.avg(F.when(known, F.col(f"final_{f}"))).alias("Mean_Final"),
            ).alias(f)
            for f in features
        ],
    )
    rows = totals.select("Cutoff_Date", "Final_Customers", "Missing_Customers", F.explode(F.array(*features)).alias("r"))
    return rows.select("Cutoff_Date", "r.Feature", "Final_Customers", "Missing_Customers", "r.Changed_Customers", "r.Mean_Known", "r.Mean_Final")


def feature_drift(panel: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Stability index of each input per walk-forward fold, and test values outside the training range.

    Rows become counts per distinct value, with one column for each snapshot
    date. Running sums over the values place every date's rows below every value,
    and since training sets are unions of dates, their sums add up: exact
    decile edges of all folds come from one ordering of the values.
    """
    sizes = {r[0]: r[1] for r in panel.groupBy("Cutoff_Date").count().collect()}  # one row per snapshot date
    dates = sorted(sizes)
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("Feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features]))
    counts = panel.select("Cutoff_Date", cells.alias("c")).groupBy("c.Feature", "c.value").agg(
        *[F.count_if(F.col("Cutoff_Date") == F.lit(d)).alias(f"n{i}") for i, d in enumerate(dates)]
    )
    below = running_totals(counts, ["Feature"], ["value"], [f"n{i}" for i in range(len(dates))])

    folds, trained, trained_here = [], F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    for i in range(1, len(dates)):
        trained, trained_here = trained + F.col(f"cum_n{i - 1}"), trained_here + F.col(f"n{i - 1}")
        size = sum(sizes[d] for d in dates[:i])
        folds.append(
            F.struct(
                F.lit(dates[i]).alias("Test_Cutoff"),
                F.lit(size).cast("bigint").alias("trained_all"),
                F.lit(sizes[dates[i]]).cast("bigint").alias("tested_all"),
                trained.alias("trained"),
                (trained_here > 0).alias("in_training"),
                F.col(f"cum_n{i}").alias("tested"),
                F.col(f"n{i}").alias("tested_here"),
            )
        )
    if not folds:
        return panel.sparkSession.createDataFrame([], "Test_Cutoff date, Feature string, Stability_Index double, Outside_Rows bigint")
    rows = below.select("Feature", "value", F.explode(F.array(*folds)).alias("f")).select("Feature", "value", "f.*")
    seen = F.col("in_training")

    def edge(i: int) -> Column:
        reached = seen & (F.col("trained") * BANDS >= F.col("trained_all") * i)
        return F.min(F.when(reached, F.struct("value", "trained", "tested")))

    edges = rows.groupBy("Test_Cutoff", "Feature", "trained_all", "tested_all").agg(
        F.array(*[edge(i) for i in range(1, BANDS)]).alias("edges"),
        F.min(F.when(seen, F.struct("value", (F.col("tested") - F.col("tested_here")).alias("tested"))))["tested"].alias("under"),
        F.max(F.when(seen, F.struct("value", "tested")))["tested"].alias("up_to_top"),
    )

    def band_share(i: int, part: str) -> Column:
        low = F.col("edges")[i - 1][part] if i else F.lit(0)
        high = F.col("edges")[i][part] if i < BANDS - 1 else F.col(f"{part}_all")
        return F.greatest((high - low) / F.col(f"{part}_all"), F.lit(LEAST_SHARE))

    index = F.lit(0.0)
    for i in range(BANDS):
        p, q = band_share(i, "trained"), band_share(i, "tested")
        index = index + (q - p) * F.log(q / p)
    outside = F.col("under") + F.col("tested_all") - F.col("up_to_top")
    return edges.select("Test_Cutoff", "Feature", index.alias("Stability_Index"), outside.cast("bigint").alias("Outside_Rows"))

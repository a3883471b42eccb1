"""Ranks and running totals within groups, without one task per group.

A window partitioned by a group puts the whole group into one task, and a
snapshot date or a model's scores for one date can hold a large share of
all rows. Here the rows are range-partitioned on (group, order) instead, so
every task holds a bounded, contiguous slice. Each task computes running
totals inside its slice; the totals of earlier slices of the same group
(one row per slice, a small table) are then added as offsets.

The order columns must make rows unique within a group for ranks to be
exact; aggregate first (for example to one row per distinct score) when
they do not.

The sliced rows are checkpointed to the shared checkpoint folder: slice
boundaries come from a sample of the input, and both passes over the
slices (and any retried task) must see the same assignment of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    value_cols: list[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``value_cols`` within each group.

    ``order_cols`` are column names or sort expressions such as
    ``F.col("score").desc()``. Without ``partitions``, adaptive execution sizes
    the slices to the data, so a small input makes few of them.
    """
    sort_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sliced = (
        df.repartitionByRange(*([partitions] if partitions else []), *[F.col(g) for g in group_cols], *sort_exprs)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_slice", *group_cols).orderBy(*sort_exprs).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.select(
        "*", *[F.sum(v).over(inside).alias(f"_local_{v}") for v in value_cols]
    )
    slice_totals = sliced.groupBy("_slice", *group_cols).agg(
        *[F.sum(v).alias(f"_slice_{v}") for v in value_cols]
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_slice",
        *group_cols,
        *[F.coalesce(F.sum(f"_slice_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
    )
    joined = local.join(offsets, ["_slice", *group_cols])
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def rank_within(
    df: DataFrame, group_cols: list[str], order_cols: list, name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Row number (1-based) within each group in the given order."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"], prefix="_cum", partitions=partitions)
    return ranked.withColumnRenamed("_cum_one", name).drop("_one")

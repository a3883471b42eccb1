"""Keep the clean table and the panel built on it, and rebuild both on demand.

A normal run builds what is missing and leaves the rest. A forced run replaces
the clean table and then the panel. A panel remembers the clean table that it
was built on, so it is also rebuilt when that table has been replaced since.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.metrics import differs
from rebuy.operators.calendar import collect_cutoffs, cutoff_calendar
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.snapshots import snapshot_facts
from rebuy.plans.jobs import read_snapshots, write_snapshots
from rebuy.plans.versions import Version, VersionedTable
from rebuy.schema import PANEL_COLUMNS

KEYS = ["CustomerID", "Cutoff_Date"]
FEATURES = [c for c in PANEL_COLUMNS if c not in (*KEYS, "Target")]


@dataclass(frozen=True)
class StoredTables:
    """The current clean table and panel, and the panel that was current before the run."""

    clean: Version
    panel: Version
    earlier_panel: Version | None


def build_tables(spark: SparkSession, raw: DataFrame, root: str, force: bool = False) -> StoredTables:
    """Build the clean table of ``raw`` and its panel below ``root`` where they are missing, or anew if forced."""
    clean_table, panel_table = VersionedTable(spark, f"{root}/clean"), VersionedTable(spark, f"{root}/panel")
    clean, panel = clean_table.current(), panel_table.current()
    earlier = panel
    if force or clean is None:
        clean = clean_table.replace(lambda path: clean_lines(raw).write.parquet(path))
    if force or panel is None or panel.built_from != clean.token:
        lines = spark.read.parquet(clean.path)
        facts = snapshot_facts(lines, collect_cutoffs(cutoff_calendar(lines)))
        panel = panel_table.replace(lambda path: write_snapshots(facts, path), built_from=clean)
    return StoredTables(clean, panel, earlier)


def compare_panels(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per date, how many rows two panels hold, and how many were added, removed, relabelled or changed."""

    def side(panel: DataFrame, mark: str) -> DataFrame:
        return panel.select(*KEYS, F.lit(True).alias(f"in_{mark}"), *[F.col(c).alias(f"{mark}_{c}") for c in [*FEATURES, "Target"]])

    both = side(stored, "old").join(side(rebuilt, "new"), KEYS, "full")
    old, new = F.col("in_old").isNotNull(), F.col("in_new").isNotNull()
    changed = F.greatest(*[differs(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in FEATURES])
    counts = {
        "Stored_Rows": old,
        "Rebuilt_Rows": new,
        "Added_Rows": new & ~old,
        "Removed_Rows": old & ~new,
        "Relabelled_Rows": old & new & (F.col("old_Target") != F.col("new_Target")),
        "Changed_Rows": old & new & changed,
    }
    return both.groupBy("Cutoff_Date").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])


def rebuild_report(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Force a rebuild and tell what the panel stored before it had wrong."""
    tables = build_tables(spark, raw, root, force=True)
    rebuilt = read_snapshots(spark, tables.panel.path)
    stored = read_snapshots(spark, tables.earlier_panel.path) if tables.earlier_panel else rebuilt.limit(0)
    return compare_panels(stored, rebuilt)

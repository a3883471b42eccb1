"""Repeat-purchase analytics on Spark.

From retail invoice lines the package cleans transactions and separates
returns, builds point-in-time customer snapshots (recency, frequency, spend,
basket and cadence features with a forward-looking repeat-purchase label),
backtests classifiers and simple rules walk-forward, and reports thresholds,
AUC, lift, feature importance and per-segment quality.

Every operator is a DataFrame -> DataFrame function, so Catalyst plans the
work and it runs unchanged on a laptop or a large cluster.
"""

__all__ = ["schema"]

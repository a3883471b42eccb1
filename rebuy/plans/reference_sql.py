"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a self-contained query over views named after the source
tables (``invoice_lines``, ``invoice_lines_text``, ``model_scores``). They
are written plainly, for example AUC by comparing every positive with every
negative and thresholds by trying each grid value, so they check the Spark
operators with an independent formulation. Only queries whose result is
fixed by definition have one.
"""

from __future__ import annotations

from rebuy.operators.calendar import calendar_sql
from rebuy.operators.cleaning import (
    CLEAN_ALL_CHANNELS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    DUPLICATE_LINE_REPORT_SQL,
    INGEST_TEXT_EXPORT_SQL,
    LINE_QUALITY_REPORT_SQL,
    RETURN_SPLIT_SUMMARY_SQL,
)
from rebuy.operators.snapshots import snapshot_sql
from rebuy.schema import PANEL_COLUMNS

CUTOFF_CALENDAR_SQL = calendar_sql(CLEAN_TRANSACTIONS_SQL)

# Panel rows plus First_Purchase_Date and Last_Purchase_Date.
SNAPSHOT_ROWS_SQL = snapshot_sql(CLEAN_TRANSACTIONS_SQL, CUTOFF_CALENDAR_SQL)

_PANEL = f"panel AS ({SNAPSHOT_ROWS_SQL})"


def _select_panel(cols: list[str]) -> str:
    return f"WITH {_PANEL} SELECT {', '.join(cols)} FROM panel"


BUILD_SNAPSHOT_PANEL_SQL = _select_panel(PANEL_COLUMNS)
REPEAT_LABELS_SQL = _select_panel(["CustomerID", "Cutoff_Date", "Target"])
RFM_FEATURES_SQL = _select_panel(
    ["CustomerID", "Cutoff_Date", "Net_Monetary", "Gross_Monetary", "Gross_Quantity", "Recency", "Frequency"]
)
BASKET_FEATURES_SQL = _select_panel(
    [
        "CustomerID",
        "Cutoff_Date",
        "Avg_Basket_Size",
        "Mean_Quantity_Per_Invoice",
        "Mean_Spend_Per_Invoice",
        "Unique_Products",
        "Diversity_Score",
    ]
)
PURCHASE_CADENCE_SQL = _select_panel(
    ["CustomerID", "Cutoff_Date", "Purchase_Interval_Mean", "Purchase_Interval_Std", "Recency_vs_Cadence"]
)
TRAILING_ACTIVITY_SQL = _select_panel(
    ["CustomerID", "Cutoff_Date", "Freq_Last_60D", "Freq_Last_90D", "Spend_Last_60D", "Spend_Last_90D"]
)
CUSTOMER_LIFETIME_SQL = _select_panel(
    ["CustomerID", "Cutoff_Date", "First_Purchase_Date", "Last_Purchase_Date", "Lifetime_Days", "Customer_Age_Ratio"]
)

SNAPSHOT_PROFILE_SQL = f"""
WITH {_PANEL}
SELECT Cutoff_Date, count(*)::BIGINT AS Customers, avg(Target::DOUBLE) AS Target_Rate,
       count(*) FILTER (WHERE Frequency = 0)::BIGINT AS Zero_Frequency
FROM panel GROUP BY Cutoff_Date
"""

_SEGMENT = """CASE WHEN Frequency <= 1 THEN 'New_or_One_Time' WHEN Recency <= 30 THEN 'Recently_Active'
                   WHEN Recency > 90 THEN 'Dormant' ELSE 'Established' END"""

LIFECYCLE_SEGMENTS_SQL = f"WITH {_PANEL} SELECT CustomerID, Cutoff_Date, {_SEGMENT} AS Segment FROM panel"

SEGMENT_REPEAT_RATE_SQL = f"""
WITH {_PANEL}
SELECT Cutoff_Date, {_SEGMENT} AS Segment, count(*)::BIGINT AS Customers, sum(Target)::BIGINT AS Repeaters,
       sum(Target)::DOUBLE / count(*) AS Repeat_Rate
FROM panel GROUP BY ALL
"""

HORIZON_LABEL_RATES_SQL = f"""
WITH {_PANEL},
clean AS ({CLEAN_TRANSACTIONS_SQL}),
h AS (SELECT unnest([30, 60, 90]) AS Horizon),
rows AS (SELECT p.CustomerID, p.Cutoff_Date, CAST(p.Cutoff_Date AS TIMESTAMP) AS cts, h.Horizon FROM panel p, h)
SELECT Cutoff_Date, Horizon::INTEGER AS Horizon, count(*)::BIGINT AS Customers,
       count(*) FILTER (WHERE hit)::BIGINT AS Repeaters, (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS Repeat_Rate
FROM (
  SELECT r.*, EXISTS (
    SELECT 1 FROM clean l WHERE l.CustomerID = r.CustomerID AND l.InvoiceDate > r.cts
      AND l.InvoiceDate <= r.cts + to_days(r.Horizon) AND l.Quantity > 0 AND NOT contains(l.InvoiceNo, 'C')
  ) AS hit FROM rows r
) GROUP BY ALL
"""

INVOICE_TIMELINE_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS Invoice_Time, count(*)::BIGINT AS Lines,
       sum(Quantity)::BIGINT AS Units, sum(TotalSpend) AS Spend
FROM clean WHERE Quantity > 0 AND Is_Return = 0 GROUP BY ALL
"""


def _five(tp: str = "TP", fp: str = "FP", fn: str = "FN", tn: str = "TN") -> str:
    """The five metrics from confusion cells, 0 on a zero denominator."""
    def r(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den})::DOUBLE END"

    pos_on = f"({tp} + {fp} + {fn}) > 0"
    neg_on = f"({tn} + {fp} + {fn}) > 0"
    macro = (
        f"((CASE WHEN {pos_on} THEN {r(f'2*{tp}', f'2*{tp}+{fp}+{fn}')} ELSE 0.0 END)"
        f" + (CASE WHEN {neg_on} THEN {r(f'2*{tn}', f'2*{tn}+{fn}+{fp}')} ELSE 0.0 END))"
        f" / (({pos_on})::INT + ({neg_on})::INT)::DOUBLE"
    )
    t1 = f"({tp} + {fn}) > 0"
    t0 = f"({tn} + {fp}) > 0"
    bal = (
        f"((CASE WHEN {t1} THEN {r(tp, f'{tp}+{fn}')} ELSE 0.0 END)"
        f" + (CASE WHEN {t0} THEN {r(tn, f'{tn}+{fp}')} ELSE 0.0 END))"
        f" / (({t1})::INT + ({t0})::INT)::DOUBLE"
    )
    return (
        f"{macro} AS Macro_F1, {bal} AS Balanced_Accuracy, {r(tn, f'{tn}+{fp}')} AS Recall_Class_0, "
        f"{r(tp, f'{tp}+{fn}')} AS Recall_Class_1, {r(tp, f'{tp}+{fp}')} AS Precision_Class_1"
    )


def _cells(label: str, pred: str) -> str:
    return (
        f"count(*) FILTER (WHERE {label} = 1 AND {pred} = 1) AS TP, "
        f"count(*) FILTER (WHERE {label} = 0 AND {pred} = 1) AS FP, "
        f"count(*) FILTER (WHERE {label} = 1 AND {pred} = 0) AS FN, "
        f"count(*) FILTER (WHERE {label} = 0 AND {pred} = 0) AS TN"
    )


_RULES = ["Active_Last_90D", "Active_Last_60D", "Recency_LTE_60", "Frequency_GTE_2", "Top_35pct_By_Recency"]

RULE_PREDICTIONS_SQL = f"""
WITH {_PANEL}
SELECT CustomerID, Cutoff_Date, Target,
       (Freq_Last_90D > 0)::INTEGER AS Active_Last_90D, (Freq_Last_60D > 0)::INTEGER AS Active_Last_60D,
       (Recency <= 60)::INTEGER AS Recency_LTE_60, (Frequency >= 2)::INTEGER AS Frequency_GTE_2,
       ((row_number() OVER (PARTITION BY Cutoff_Date ORDER BY Recency, CustomerID))::DOUBLE
         / (count(*) OVER (PARTITION BY Cutoff_Date))::DOUBLE <= 0.35::DOUBLE)::INTEGER AS Top_35pct_By_Recency
FROM panel
"""

RULE_BACKTEST_SQL = f"""
WITH preds AS ({RULE_PREDICTIONS_SQL}),
long AS (
  UNPIVOT preds ON {", ".join(_RULES)} INTO NAME Baseline VALUE Prediction
),
cells AS (
  SELECT Baseline, Cutoff_Date, count(*)::BIGINT AS Customers, avg(Target::DOUBLE) AS Target_Rate,
         {_cells("Target", "Prediction")}
  FROM long GROUP BY ALL
)
SELECT Baseline, Cutoff_Date, Customers, Target_Rate, {_five()} FROM cells
"""

RULE_LEADERBOARD_SQL = f"""
WITH b AS ({RULE_BACKTEST_SQL})
SELECT Baseline, count(DISTINCT Cutoff_Date)::BIGINT AS Folds, avg(Macro_F1) AS Mean_Macro_F1,
       avg(Balanced_Accuracy) AS Mean_Balanced_Accuracy, avg(Recall_Class_0) AS Mean_Recall_Class_0,
       avg(Recall_Class_1) AS Mean_Recall_Class_1, avg(Precision_Class_1) AS Mean_Precision_Class_1
FROM b GROUP BY Baseline
"""


def _folds_sql(purge_days: int = 0) -> str:
    purge = f"AND tr.Cutoff_Date + INTERVAL {purge_days} DAY <= te.Cutoff_Date" if purge_days else ""
    return f"""
WITH {_PANEL},
d AS (SELECT Cutoff_Date, count(*) AS Rows, row_number() OVER (ORDER BY Cutoff_Date) AS idx FROM panel GROUP BY Cutoff_Date)
SELECT (te.idx - 1)::INTEGER AS Fold, te.Cutoff_Date AS Test_Cutoff, tr.Cutoff_Date AS Train_Cutoff,
       tr.Rows::BIGINT AS Train_Rows, te.Rows::BIGINT AS Test_Rows
FROM d te JOIN d tr ON tr.idx < te.idx {purge}
WHERE te.idx > 1
"""


WALK_FORWARD_FOLDS_SQL = _folds_sql()
PURGED_WALK_FORWARD_FOLDS_SQL = _folds_sql(90)

FOLD_LEAKAGE_AUDIT_SQL = f"""
WITH folds AS ({WALK_FORWARD_FOLDS_SQL}),
{_PANEL},
clean AS ({CLEAN_TRANSACTIONS_SQL}),
firsts AS (
  SELECT p.CustomerID, p.Cutoff_Date, min(l.InvoiceDate) AS first_label
  FROM panel p JOIN clean l ON l.CustomerID = p.CustomerID
   AND l.InvoiceDate > CAST(p.Cutoff_Date AS TIMESTAMP)
   AND l.InvoiceDate <= CAST(p.Cutoff_Date AS TIMESTAMP) + INTERVAL 90 DAY
  WHERE p.Target = 1 AND l.Quantity > 0 AND NOT contains(l.InvoiceNo, 'C')
  GROUP BY ALL
)
SELECT f.Test_Cutoff, f.Train_Cutoff,
       greatest(0, date_diff('day', f.Test_Cutoff, f.Train_Cutoff + INTERVAL 90 DAY))::INTEGER AS Leak_Days,
       (SELECT count(*) FROM firsts x WHERE x.Cutoff_Date = f.Train_Cutoff)::BIGINT AS Train_Positives,
       (SELECT count(*) FROM firsts x WHERE x.Cutoff_Date = f.Train_Cutoff
          AND x.first_label > CAST(f.Test_Cutoff AS TIMESTAMP))::BIGINT AS Leaked_Positives
FROM folds f
"""

_FEATURES = [
    "Cutoff_Month",
    "Frequency",
    "Net_Monetary",
    "Gross_Monetary",
    "Gross_Quantity",
    "Unique_Products",
    "Avg_Basket_Size",
    "Mean_Spend_Per_Invoice",
    "Diversity_Score",
    "Purchase_Interval_Mean",
    "Purchase_Interval_Std",
    "Recency_vs_Cadence",
    "Freq_Last_90D",
    "Spend_Last_90D",
    "Customer_Age_Ratio",
]

SCALER_STATISTICS_SQL = f"""
WITH folds AS ({WALK_FORWARD_FOLDS_SQL}),
{_PANEL},
long AS (UNPIVOT (SELECT Cutoff_Date, {", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES)} FROM panel)
         ON {", ".join(_FEATURES)} INTO NAME Feature VALUE x)
SELECT f.Test_Cutoff, l.Feature, avg(l.x) AS Mean,
       CASE WHEN max(l.x) = min(l.x) THEN 1.0 ELSE stddev_pop(l.x) END AS Std
FROM folds f JOIN long l ON l.Cutoff_Date = f.Train_Cutoff
GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = f"""
WITH folds AS ({WALK_FORWARD_FOLDS_SQL}),
{_PANEL},
t AS (SELECT f.Test_Cutoff, p.Target FROM folds f JOIN panel p ON p.Cutoff_Date = f.Train_Cutoff)
SELECT Test_Cutoff, Class, Rows, (sum(Rows) OVER (PARTITION BY Test_Cutoff))::DOUBLE / (2.0 * Rows) AS Weight
FROM (SELECT Test_Cutoff, Target::INTEGER AS Class, count(*)::BIGINT AS Rows FROM t GROUP BY Test_Cutoff, Target)
"""

# Delivered scores: the latest non-null delivery joined to the snapshot at its date.
SCORED_ROWS_SQL = f"""
WITH latest AS (
  SELECT CustomerID, Cutoff_Date, Model, arg_max(Purchase_Probability, scored_at) AS Purchase_Probability
  FROM model_scores WHERE Purchase_Probability IS NOT NULL GROUP BY ALL
),
snap AS ({snapshot_sql(CLEAN_TRANSACTIONS_SQL, "SELECT DISTINCT Cutoff_Date FROM model_scores")})
SELECT l.CustomerID, l.Cutoff_Date, l.Model, l.Purchase_Probability, s.Target, s.Frequency, s.Recency
FROM latest l JOIN snap s USING (CustomerID, Cutoff_Date)
"""

_SCORED = f"scored AS ({SCORED_ROWS_SQL})"

SCORED_SNAPSHOTS_SQL = (
    f"WITH {_SCORED} SELECT CustomerID, Cutoff_Date, Model, Purchase_Probability, Target FROM scored"
)

BINARY_METRICS_SQL = f"""
WITH {_SCORED},
c AS (SELECT Model, Cutoff_Date, count(*)::BIGINT AS Customers,
             {_cells("Target", "(Purchase_Probability >= 0.5::DOUBLE)::INT")} FROM scored GROUP BY ALL)
SELECT Model, Cutoff_Date, Customers, {_five()} FROM c
"""


def _auc(rows: str, keys: str) -> str:
    """Pairwise AUC over a CTE ``rows`` with Target and Purchase_Probability."""
    ks = [k.strip() for k in keys.split(",")]
    on = " AND ".join(f"p.{k} = n.{k}" for k in ks)
    return f"""
SELECT c.*, CASE WHEN w.pairs > 0 THEN w.won / w.pairs END AS AUC
FROM (SELECT {keys}, count(*) FILTER (WHERE Target = 1)::BIGINT AS Positives,
             count(*) FILTER (WHERE Target = 0)::BIGINT AS Negatives FROM {rows} GROUP BY ALL) c
LEFT JOIN (
  SELECT {", ".join(f"p.{k} AS {k}" for k in ks)}, count(*)::DOUBLE AS pairs,
         sum(CASE WHEN p.Purchase_Probability > n.Purchase_Probability THEN 1.0
                  WHEN p.Purchase_Probability = n.Purchase_Probability THEN 0.5 ELSE 0.0 END)::DOUBLE AS won
  FROM {rows} p JOIN {rows} n ON {on}
  WHERE p.Target = 1 AND n.Target = 0 GROUP BY ALL
) w USING ({keys})
"""


ROC_AUC_SQL = f"WITH {_SCORED} {_auc('scored', 'Model, Cutoff_Date')}"

_GRID = "SELECT i, i::DOUBLE * ((0.95::DOUBLE - 0.05::DOUBLE) / 90.0::DOUBLE) + 0.05::DOUBLE AS t FROM range(91) g(i)"


def _best(rows: str, keys: str) -> str:
    """Grid threshold maximising macro-F1 per group, smallest index on ties."""
    return f"""
SELECT {keys}, t AS Selected_Threshold, Macro_F1 AS Macro_F1_At_Threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY Macro_F1 DESC, i) AS rn FROM (
    SELECT {keys}, i, t, {_five()} FROM (
      SELECT {", ".join(f"r.{k.strip()}" for k in keys.split(","))}, g.i, g.t,
             {_cells("r.Target", "(r.Purchase_Probability >= g.t)::INT")}
      FROM {rows} r, ({_GRID}) g GROUP BY ALL
    )
  )
) WHERE rn = 1
"""


BEST_THRESHOLD_SQL = f"WITH {_SCORED} {_best('scored', 'Model, Cutoff_Date')}"


def _top(rows: str, keys: str, percents: list[float]) -> str:
    pct = ", ".join(f"{p}::DOUBLE" for p in percents)
    ks = ", ".join(f"r.{k.strip()}" for k in keys.split(","))
    return f"""
SELECT {keys}, Percent, k AS Top_Rows, hits::DOUBLE / k AS Precision_Top,
       CASE WHEN base > 0 THEN (hits::DOUBLE / k) / base ELSE 0.0 END AS Lift
FROM (
  SELECT {ks}, r.Percent, r.k, r.base, sum(CASE WHEN r.rk <= r.k THEN r.Target ELSE 0 END) AS hits
  FROM (
    SELECT x.*, p.Percent, greatest(1, ceil(x.n::DOUBLE * p.Percent))::BIGINT AS k
    FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY Purchase_Probability DESC, CustomerID) AS rk,
             count(*) OVER (PARTITION BY {keys}) AS n, avg(Target::DOUBLE) OVER (PARTITION BY {keys}) AS base
      FROM {rows}
    ) x, (SELECT unnest([{pct}]) AS Percent) p
  ) r
  GROUP BY {ks}, r.Percent, r.k, r.base
)
"""


TOP_K_LIFT_SQL = f"WITH {_SCORED} {_top('scored', 'Model, Cutoff_Date', [0.1, 0.2])}"

# Walk-forward over delivered scores: train rows are a model's earlier dates pooled.
_FOLD_ROWS = f"""
{_SCORED},
tests AS (
  SELECT Model, Cutoff_Date AS Test_Cutoff FROM (SELECT DISTINCT Model, Cutoff_Date FROM scored) d
  WHERE Cutoff_Date > (SELECT min(Cutoff_Date) FROM scored s WHERE s.Model = d.Model)
),
train AS (SELECT t.Test_Cutoff, s.* FROM tests t JOIN scored s ON s.Model = t.Model AND s.Cutoff_Date < t.Test_Cutoff),
test AS (SELECT t.Test_Cutoff, s.* FROM tests t JOIN scored s ON s.Model = t.Model AND s.Cutoff_Date = t.Test_Cutoff),
thr AS ({_best('train', 'Model, Test_Cutoff')}),
sizes AS (SELECT Model, Test_Cutoff, count(DISTINCT Cutoff_Date)::BIGINT AS Train_Cutoffs, count(*)::BIGINT AS Train_Customers
          FROM train GROUP BY ALL)
"""

FOLD_METRICS_SQL = f"""
WITH {_FOLD_ROWS},
pred AS (SELECT x.*, (x.Purchase_Probability >= h.Selected_Threshold)::INT AS Prediction
         FROM test x JOIN thr h USING (Model, Test_Cutoff)),
rep AS (SELECT Model, Test_Cutoff, count(*)::BIGINT AS Test_Customers, avg(Target::DOUBLE) AS Target_Rate,
               {_cells("Target", "Prediction")} FROM pred GROUP BY ALL),
auc AS ({_auc('test', 'Model, Test_Cutoff')}),
top AS ({_top('test', 'Model, Test_Cutoff', [0.1])})
SELECT r.Model, r.Test_Cutoff, z.Train_Cutoffs, z.Train_Customers, r.Test_Customers, r.Target_Rate,
       h.Selected_Threshold AS Train_Selected_Threshold, h.Macro_F1_At_Threshold AS Train_Macro_F1_At_Threshold,
       a.AUC, {_five("r.TP", "r.FP", "r.FN", "r.TN")},
       p.Precision_Top AS Precision_Top_10pct, p.Lift AS Lift_Top_10pct
FROM rep r JOIN sizes z USING (Model, Test_Cutoff) JOIN thr h USING (Model, Test_Cutoff)
JOIN auc a USING (Model, Test_Cutoff) JOIN top p USING (Model, Test_Cutoff)
"""

MODEL_LEADERBOARD_SQL = f"""
WITH f AS ({FOLD_METRICS_SQL})
SELECT Model, count(DISTINCT Test_Cutoff)::BIGINT AS Folds, avg(AUC) AS Mean_AUC, stddev_samp(AUC) AS Std_AUC,
       avg(Macro_F1) AS Mean_Macro_F1, stddev_samp(Macro_F1) AS Std_Macro_F1,
       avg(Balanced_Accuracy) AS Mean_Balanced_Accuracy, avg(Recall_Class_0) AS Mean_Recall_Class_0,
       avg(Recall_Class_1) AS Mean_Recall_Class_1, avg(Lift_Top_10pct) AS Mean_Lift_Top_10pct
FROM f GROUP BY Model
"""

BEST_MODEL_SQL = f"""
WITH b AS ({MODEL_LEADERBOARD_SQL})
SELECT Model, Mean_Macro_F1, Folds FROM b ORDER BY Mean_Macro_F1 DESC, Model LIMIT 1
"""

SEGMENT_METRICS_SQL = f"""
WITH {_FOLD_ROWS},
best AS (
  SELECT Model FROM (
    SELECT Model, avg(Macro_F1) AS mm FROM (
      SELECT Model, Test_Cutoff, {_five()} FROM (
        SELECT x.Model, x.Test_Cutoff, {_cells("x.Target", "(x.Purchase_Probability >= h.Selected_Threshold)::INT")}
        FROM test x JOIN thr h USING (Model, Test_Cutoff) GROUP BY ALL
      )
    ) GROUP BY Model
  ) ORDER BY mm DESC, Model LIMIT 1
),
rows AS (
  SELECT x.*, (x.Purchase_Probability >= h.Selected_Threshold)::INT AS Prediction, {_SEGMENT} AS Segment
  FROM test x JOIN thr h USING (Model, Test_Cutoff) WHERE x.Model = (SELECT Model FROM best)
),
c AS (SELECT Model, Segment, count(*)::BIGINT AS Customers, avg(Target::DOUBLE) AS Target_Rate,
             avg(Purchase_Probability) AS Avg_Purchase_Probability, {_cells("Target", "Prediction")}
      FROM rows GROUP BY ALL)
SELECT Model, Segment, Customers, Target_Rate, {_five()}, Avg_Purchase_Probability FROM c
"""

CUSTOMER_SCORECARD_SQL = f"""
WITH {_SCORED},
d AS (SELECT * FROM scored WHERE Cutoff_Date = (SELECT max(Cutoff_Date) FROM scored))
SELECT CustomerID, max(Target)::INTEGER AS Actual_Target,
       max(Purchase_Probability) FILTER (WHERE Model = 'Logistic Regression') AS Logistic_Regression_Prob,
       max(Purchase_Probability) FILTER (WHERE Model = 'Random Forest') AS Random_Forest_Prob,
       max(Purchase_Probability) FILTER (WHERE Model = 'Gradient Boosting') AS Gradient_Boosting_Prob
FROM d GROUP BY CustomerID
"""

HOLDOUT_COMPARISON_SQL = f"""
WITH {_SCORED},
D AS (SELECT max(Cutoff_Date) AS Test_Cutoff FROM scored),
test AS (SELECT D.Test_Cutoff, s.* FROM scored s, D WHERE s.Cutoff_Date = D.Test_Cutoff),
train AS (SELECT D.Test_Cutoff, s.* FROM scored s, D WHERE s.Cutoff_Date < D.Test_Cutoff),
thr AS ({_best('train', 'Model, Test_Cutoff')}),
half AS (SELECT Model, Test_Cutoff, count(*)::BIGINT AS Test_Customers, avg(Target::DOUBLE) AS Target_Rate,
                {_cells("Target", "(Purchase_Probability >= 0.5::DOUBLE)::INT")} FROM test GROUP BY ALL),
tuned AS (SELECT x.Model, x.Test_Cutoff, {_cells("x.Target", "(x.Purchase_Probability >= h.Selected_Threshold)::INT")}
          FROM test x JOIN thr h USING (Model, Test_Cutoff) GROUP BY ALL),
auc AS ({_auc('test', 'Model, Test_Cutoff')}),
top AS ({_top('test', 'Model, Test_Cutoff', [0.1, 0.2])}),
tc AS (SELECT Model, count(DISTINCT Cutoff_Date)::BIGINT AS Train_Cutoffs FROM train GROUP BY Model),
hm AS (SELECT Model, Test_Cutoff, Test_Customers, Target_Rate,
              CASE WHEN 2*TP+FP+FN = 0 THEN 0.0 ELSE (2*TP)::DOUBLE / (2*TP+FP+FN) END AS F1_Default_0_50,
              {_five()} FROM half),
tm AS (SELECT Model, Test_Cutoff, {_five()} FROM tuned)
SELECT hm.Model, coalesce(tc.Train_Cutoffs, 0)::BIGINT AS Train_Cutoffs, hm.Test_Cutoff, hm.Test_Customers,
       hm.Target_Rate, a.AUC, hm.F1_Default_0_50, hm.Macro_F1 AS Macro_F1_Default_0_50,
       hm.Balanced_Accuracy AS Balanced_Accuracy_0_50, tm.Macro_F1 AS Selected_Macro_F1,
       h.Selected_Threshold, tm.Balanced_Accuracy AS Selected_Balanced_Accuracy,
       tm.Recall_Class_0, tm.Recall_Class_1,
       t1.Precision_Top AS Precision_Top_10pct, t1.Lift AS Lift_Top_10pct,
       t2.Precision_Top AS Precision_Top_20pct, t2.Lift AS Lift_Top_20pct
FROM hm JOIN auc a USING (Model, Test_Cutoff)
LEFT JOIN thr h USING (Model, Test_Cutoff) LEFT JOIN tm USING (Model, Test_Cutoff)
LEFT JOIN tc USING (Model)
JOIN (SELECT * FROM top WHERE Percent = 0.1::DOUBLE) t1 USING (Model, Test_Cutoff)
JOIN (SELECT * FROM top WHERE Percent = 0.2::DOUBLE) t2 USING (Model, Test_Cutoff)
"""

RULE_MODEL_COMPARISON_SQL = f"""
WITH rb AS ({RULE_BACKTEST_SQL}),
fm AS ({FOLD_METRICS_SQL}),
common AS (
  SELECT DISTINCT Cutoff_Date FROM rb
  WHERE Cutoff_Date IN (SELECT Test_Cutoff FROM fm GROUP BY Test_Cutoff
                        HAVING count(DISTINCT Model) = (SELECT count(DISTINCT Model) FROM fm))
),
m AS (
  SELECT Baseline AS Method, 'rule' AS Kind, Cutoff_Date, Macro_F1, Balanced_Accuracy, Recall_Class_1
  FROM rb WHERE Cutoff_Date IN (SELECT Cutoff_Date FROM common)
  UNION ALL
  SELECT Model, 'model', Test_Cutoff, Macro_F1, Balanced_Accuracy, Recall_Class_1
  FROM fm WHERE Test_Cutoff IN (SELECT Cutoff_Date FROM common)
)
SELECT Method, Kind, count(DISTINCT Cutoff_Date)::BIGINT AS Folds, avg(Macro_F1) AS Mean_Macro_F1,
       avg(Balanced_Accuracy) AS Mean_Balanced_Accuracy, avg(Recall_Class_1) AS Mean_Recall_Class_1
FROM m GROUP BY Method, Kind
"""

AFFECTED_CUTOFFS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
b AS (SELECT max(loaded_at) AS B, max(loaded_at) - INTERVAL 7 DAY AS A FROM invoice_lines),
cal AS ({calendar_sql("SELECT * FROM clean WHERE loaded_at <= (SELECT B FROM b)")})
SELECT c.Cutoff_Date, count(*)::BIGINT AS New_Lines, count(DISTINCT l.CustomerID)::BIGINT AS New_Customers
FROM cal c JOIN clean l
  ON l.InvoiceDate >= CAST(c.Cutoff_Date AS TIMESTAMP) - INTERVAL 120 DAY
 AND l.InvoiceDate <= CAST(c.Cutoff_Date AS TIMESTAMP) + INTERVAL 90 DAY
WHERE l.loaded_at > (SELECT A FROM b) AND l.loaded_at <= (SELECT B FROM b)
GROUP BY c.Cutoff_Date
"""

STREAMING_CUSTOMER_ACTIVITY_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CustomerID, count(*)::BIGINT AS Lines,
       count(DISTINCT CASE WHEN Quantity > 0 AND Is_Return = 0 THEN InvoiceNo END)::BIGINT AS Purchase_Invoices,
       sum(TotalSpend) AS Net_Spend,
       max(CASE WHEN Quantity > 0 AND Is_Return = 0 THEN InvoiceDate END) AS Last_Purchase
FROM clean GROUP BY CustomerID
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH {_PANEL},
seg AS (SELECT CustomerID, Cutoff_Date, {_SEGMENT} AS Segment FROM panel),
pairs AS (
  SELECT From_Cutoff, To_Cutoff FROM (
    SELECT Cutoff_Date AS From_Cutoff, lead(Cutoff_Date) OVER (ORDER BY Cutoff_Date) AS To_Cutoff
    FROM (SELECT DISTINCT Cutoff_Date FROM panel)
  ) WHERE To_Cutoff IS NOT NULL
),
a AS (SELECT s.CustomerID, p.From_Cutoff, p.To_Cutoff, s.Segment FROM seg s JOIN pairs p ON s.Cutoff_Date = p.From_Cutoff),
b AS (SELECT s.CustomerID, p.From_Cutoff, p.To_Cutoff, s.Segment FROM seg s JOIN pairs p ON s.Cutoff_Date = p.To_Cutoff)
SELECT coalesce(a.From_Cutoff, b.From_Cutoff) AS From_Cutoff, coalesce(a.To_Cutoff, b.To_Cutoff) AS To_Cutoff,
       coalesce(a.Segment, 'Absent') AS From_Segment, coalesce(b.Segment, 'Absent') AS To_Segment,
       count(*)::BIGINT AS Customers
FROM a FULL JOIN b ON a.CustomerID = b.CustomerID AND a.From_Cutoff = b.From_Cutoff AND a.To_Cutoff = b.To_Cutoff
GROUP BY ALL
"""

PRODUCT_RETURN_RATES_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT StockCode, CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month,
       sum(Gross_Quantity)::BIGINT AS Units_Sold, sum(Return_Quantity)::BIGINT AS Units_Returned,
       sum(Gross_Spend) AS Sales_Value, sum(Return_Amount) AS Returned_Value, count(*)::BIGINT AS Lines,
       CASE WHEN sum(Gross_Spend) + sum(Return_Amount) = 0 THEN NULL
            ELSE sum(Return_Amount)::DOUBLE / (sum(Gross_Spend) + sum(Return_Amount))::DOUBLE END AS Return_Share
FROM clean GROUP BY ALL
"""

SCORE_CALIBRATION_SQL = f"""
WITH {_SCORED}
SELECT Model, Cutoff_Date, least(floor(Purchase_Probability * 10), 9)::INTEGER AS Band,
       count(*)::BIGINT AS Customers, avg(Purchase_Probability) AS Mean_Probability,
       avg(Target::DOUBLE) AS Repeat_Rate
FROM scored GROUP BY ALL
"""

__all__ = [
    "SCORE_CALIBRATION_SQL",
    "PRODUCT_RETURN_RATES_SQL",
    "SEGMENT_TRANSITIONS_SQL",
    "AFFECTED_CUTOFFS_SQL",
    "STREAMING_CUSTOMER_ACTIVITY_SQL",
    "BASKET_FEATURES_SQL",
    "BEST_MODEL_SQL",
    "BEST_THRESHOLD_SQL",
    "BINARY_METRICS_SQL",
    "BUILD_SNAPSHOT_PANEL_SQL",
    "CLASS_WEIGHTS_SQL",
    "CLEAN_ALL_CHANNELS_SQL",
    "CLEAN_TRANSACTIONS_SQL",
    "CUSTOMER_LIFETIME_SQL",
    "CUSTOMER_SCORECARD_SQL",
    "CUTOFF_CALENDAR_SQL",
    "DUPLICATE_LINE_REPORT_SQL",
    "FOLD_LEAKAGE_AUDIT_SQL",
    "FOLD_METRICS_SQL",
    "HOLDOUT_COMPARISON_SQL",
    "HORIZON_LABEL_RATES_SQL",
    "INGEST_TEXT_EXPORT_SQL",
    "INVOICE_TIMELINE_SQL",
    "LIFECYCLE_SEGMENTS_SQL",
    "LINE_QUALITY_REPORT_SQL",
    "MODEL_LEADERBOARD_SQL",
    "PURCHASE_CADENCE_SQL",
    "PURGED_WALK_FORWARD_FOLDS_SQL",
    "REPEAT_LABELS_SQL",
    "RETURN_SPLIT_SUMMARY_SQL",
    "RFM_FEATURES_SQL",
    "ROC_AUC_SQL",
    "RULE_BACKTEST_SQL",
    "RULE_LEADERBOARD_SQL",
    "RULE_MODEL_COMPARISON_SQL",
    "RULE_PREDICTIONS_SQL",
    "SCALER_STATISTICS_SQL",
    "SCORED_SNAPSHOTS_SQL",
    "SEGMENT_METRICS_SQL",
    "SEGMENT_REPEAT_RATE_SQL",
    "SNAPSHOT_PROFILE_SQL",
    "TOP_K_LIFT_SQL",
    "TRAILING_ACTIVITY_SQL",
    "WALK_FORWARD_FOLDS_SQL",
]

COHORT_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
buys AS (SELECT CustomerID, date_trunc('month', InvoiceDate)::DATE AS m, TotalSpend FROM clean WHERE Quantity > 0 AND Is_Return = 0),
firsts AS (SELECT CustomerID, min(m) AS Cohort_Month FROM buys GROUP BY ALL),
months AS (SELECT DISTINCT Cohort_Month, unnest(generate_series(0, datediff('month', Cohort_Month, (SELECT max(m) FROM buys))))::INTEGER AS Months_Since FROM firsts)
SELECT months.Cohort_Month, Months_Since,
       (SELECT count(*) FROM firsts f WHERE f.Cohort_Month = months.Cohort_Month)::BIGINT AS Cohort_Customers,
       count(DISTINCT b.CustomerID)::BIGINT AS Active_Customers,
       count(DISTINCT b.CustomerID) / (SELECT count(*) FROM firsts f WHERE f.Cohort_Month = months.Cohort_Month)::DOUBLE AS Retention,
       coalesce(sum(b.TotalSpend), 0)::DECIMAL(38,4) AS Spend
FROM months LEFT JOIN (SELECT * FROM buys JOIN firsts USING (CustomerID)) b
  ON b.Cohort_Month = months.Cohort_Month AND datediff('month', b.Cohort_Month, b.m) = Months_Since
GROUP BY months.Cohort_Month, Months_Since
"""

# Clean lines that make a customer's snapshot at c positive: c < time <= c + 90 days.
_REPEATS = f"repeats AS (SELECT CustomerID, InvoiceDate, TotalSpend FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE Quantity > 0 AND InvoiceNo NOT LIKE '%C%')"
_AFTER = "r.InvoiceDate > s.Cutoff_Date::TIMESTAMP AND r.InvoiceDate <= s.Cutoff_Date::TIMESTAMP + INTERVAL 90 DAY"

CAMPAIGN_REACH_SQL = f"""
WITH {_SCORED}, {_REPEATS},
ranked AS (
  SELECT s.Cutoff_Date, s.CustomerID, s.Target,
         row_number() OVER (PARTITION BY Cutoff_Date ORDER BY Purchase_Probability DESC, CustomerID) AS r,
         count(*) OVER (PARTITION BY Cutoff_Date) AS n,
         (SELECT coalesce(sum(r.TotalSpend), 0) FROM repeats r WHERE r.CustomerID = s.CustomerID AND {_AFTER}) AS spend
  FROM scored s WHERE s.Model = (SELECT Model FROM ({BEST_MODEL_SQL}))
),
cuts AS (
  SELECT Cutoff_Date, b::INTEGER AS Budget_Pct, ceil(n * b / 100.0)::BIGINT AS Contacted,
         sum(CASE WHEN r <= ceil(n * b / 100.0) THEN Target ELSE 0 END)::BIGINT AS Buyers_Reached,
         sum(CASE WHEN r <= ceil(n * b / 100.0) THEN spend ELSE 0 END)::DECIMAL(38,4) AS Spend_Reached,
         sum(Target) AS buyers, sum(spend) AS total
  FROM ranked, range(10, 101, 10) t(b) GROUP BY Cutoff_Date, b, n
)
SELECT Cutoff_Date, Budget_Pct, Contacted, Buyers_Reached, Spend_Reached,
       Buyers_Reached::DOUBLE / nullif(buyers, 0)::DOUBLE AS Buyer_Share, Spend_Reached::DOUBLE / nullif(total, 0)::DOUBLE AS Spend_Share
FROM cuts
"""

STREAMING_SCORE_OUTCOMES_SQL = f"""
WITH {_REPEATS},
s AS (
  SELECT CustomerID, Cutoff_Date, Model, arg_max(Purchase_Probability, scored_at) AS Purchase_Probability
  FROM model_scores WHERE Purchase_Probability IS NOT NULL GROUP BY ALL
)
SELECT s.*, min(r.InvoiceDate) AS First_Purchase,
       floor(epoch(min(r.InvoiceDate) - s.Cutoff_Date::TIMESTAMP) / 86400)::BIGINT AS Days_To_Purchase
FROM s LEFT JOIN repeats r ON r.CustomerID = s.CustomerID AND {_AFTER}
GROUP BY s.CustomerID, s.Cutoff_Date, s.Model, s.Purchase_Probability
"""


def _placement(score: str) -> str:
    """How often ``x`` is on the right side of ``y``, a customer of the other class."""
    return f"avg(CASE WHEN x.{score} = y.{score} THEN 0.5 WHEN (x.{score} > y.{score}) = (x.Target = 1) THEN 1.0 WHEN y.{score} IS NOT NULL THEN 0.0 END)"


MODEL_AUC_DIFFERENCE_SQL = f"""
WITH {_SCORED},
pairs AS (
  SELECT a.Cutoff_Date, a.Model AS Model_A, b.Model AS Model_B, a.CustomerID, a.Target,
         a.Purchase_Probability AS pa, b.Purchase_Probability AS pb
  FROM scored a JOIN scored b ON a.CustomerID = b.CustomerID AND a.Cutoff_Date = b.Cutoff_Date AND a.Model < b.Model
),
placed AS (
  SELECT x.Cutoff_Date, x.Model_A, x.Model_B, x.CustomerID, x.Target, {_placement('pa')} AS a, {_placement('pb')} AS b
  FROM pairs x LEFT JOIN pairs y
    ON x.Cutoff_Date = y.Cutoff_Date AND x.Model_A = y.Model_A AND x.Model_B = y.Model_B AND x.Target <> y.Target
  GROUP BY ALL
)
SELECT Cutoff_Date, Model_A, Model_B, sum(Target)::BIGINT AS Positives, sum(1 - Target)::BIGINT AS Negatives,
       avg(a) FILTER (Target = 1) AS AUC_A, avg(b) FILTER (Target = 1) AS AUC_B,
       avg(a) FILTER (Target = 1) - avg(b) FILTER (Target = 1) AS Difference,
       sqrt(var_samp(a - b) FILTER (Target = 1) / sum(Target) + var_samp(a - b) FILTER (Target = 0) / sum(1 - Target)) AS Std_Error
FROM placed GROUP BY ALL
"""

_INPUTS = f"""inputs AS (
  SELECT CustomerID, Cutoff_Date, unnest({_FEATURES}) AS Feature,
         round(unnest([{', '.join(f'{f}::DOUBLE' for f in _FEATURES)}]), 6) AS v
  FROM panel
)"""

FEATURE_DRIFT_SQL = f"""
WITH {_PANEL}, {_INPUTS},
tests AS (SELECT DISTINCT Cutoff_Date AS Test_Cutoff FROM panel WHERE Cutoff_Date > (SELECT min(Cutoff_Date) FROM panel)),
trained AS (
  SELECT Test_Cutoff, Feature, list_sort(list(v)) AS vs FROM tests JOIN inputs ON Cutoff_Date < Test_Cutoff GROUP BY ALL
),
edges AS (
  SELECT *, [vs[(i * len(vs) + 9) // 10] for i in range(1, 10)] AS e FROM trained
),
bands AS (
  SELECT Test_Cutoff, Feature, Cutoff_Date < Test_Cutoff AS training, len(list_filter(e, lambda x: x < v)) AS band,
         v < vs[1] OR v > vs[-1] AS outside
  FROM edges JOIN inputs USING (Feature) WHERE Cutoff_Date <= Test_Cutoff
),
shares AS (
  SELECT Test_Cutoff, Feature, b,
         greatest(count(*) FILTER (training AND band = b) / count(*) FILTER (training), 0.0001) AS p,
         greatest(count(*) FILTER (NOT training AND band = b) / count(*) FILTER (NOT training), 0.0001) AS q,
         count(*) FILTER (NOT training AND outside) AS outside
  FROM bands, range(10) t(b) GROUP BY ALL
)
SELECT Test_Cutoff, Feature, sum((q - p) * ln(q / p)) AS Stability_Index, max(outside)::BIGINT AS Outside_Rows
FROM shares GROUP BY ALL
"""

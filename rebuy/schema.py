"""Column names, schemas and fixed vocabularies shared by all jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns every source of invoice lines must provide, in order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", LongType()),
        StructField("InvoiceDate", TimestampNTZType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", LongType()),
        StructField("Country", StringType()),
    ]
)

# Shop lines also carry the time they reached the landing table.
LANDED_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("loaded_at", TimestampNTZType())])

# The web-shop export holds the same eight columns, all as text.
TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])

DERIVED_COLUMNS = [
    "Is_Return",
    "TotalSpend",
    "Line_Amount",
    "Gross_Spend",
    "Return_Amount",
    "Gross_Quantity",
    "Return_Quantity",
]

CLEAN_COLUMNS = RAW_COLUMNS + ["loaded_at"] + DERIVED_COLUMNS

# Snapshot panel: keys, twenty features and the label, in this order.
PANEL_COLUMNS = [
    "CustomerID",
    "Cutoff_Date",
    "Cutoff_Month",
    "Recency",
    "Frequency",
    "Net_Monetary",
    "Gross_Monetary",
    "Gross_Quantity",
    "Unique_Products",
    "Avg_Basket_Size",
    "Mean_Quantity_Per_Invoice",
    "Mean_Spend_Per_Invoice",
    "Diversity_Score",
    "Purchase_Interval_Mean",
    "Purchase_Interval_Std",
    "Recency_vs_Cadence",
    "Freq_Last_60D",
    "Freq_Last_90D",
    "Spend_Last_60D",
    "Spend_Last_90D",
    "Lifetime_Days",
    "Customer_Age_Ratio",
    "Target",
]

# Features the models do not see.
EXCLUDED_FEATURES = [
    "Freq_Last_60D",
    "Spend_Last_60D",
    "Mean_Quantity_Per_Invoice",
    "Lifetime_Days",
    "Recency",
]

# The fifteen model inputs, in the order of the design matrix.
MODEL_FEATURES = [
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

# Lifecycle segment names.
SEGMENTS = ["New_or_One_Time", "Recently_Active", "Dormant", "Established"]

# Rule baselines, in report order.
RULES = [
    "Active_Last_90D",
    "Active_Last_60D",
    "Recency_LTE_60",
    "Frequency_GTE_2",
    "Top_35pct_By_Recency",
]

# Model names as they appear in prediction and score tables.
LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosting"
MODELS = [LOGISTIC, FOREST, BOOSTED]

# The five classification metrics reported everywhere.
METRICS = [
    "Macro_F1",
    "Balanced_Accuracy",
    "Recall_Class_0",
    "Recall_Class_1",
    "Precision_Class_1",
]

PREDICTION_COLUMNS = [
    "CustomerID",
    "Cutoff_Date",
    "Target",
    "Model",
    "Purchase_Probability",
    "Selected_Threshold",
    "Prediction",
]

FOLD_METRIC_COLUMNS = [
    "Model",
    "Test_Cutoff",
    "Train_Cutoffs",
    "Train_Customers",
    "Test_Customers",
    "Target_Rate",
    "Train_Selected_Threshold",
    "Train_Macro_F1_At_Threshold",
    "AUC",
    *METRICS,
    "Precision_Top_10pct",
    "Lift_Top_10pct",
]

LEADERBOARD_COLUMNS = [
    "Model",
    "Folds",
    "Mean_AUC",
    "Std_AUC",
    "Mean_Macro_F1",
    "Std_Macro_F1",
    "Mean_Balanced_Accuracy",
    "Mean_Recall_Class_0",
    "Mean_Recall_Class_1",
    "Mean_Lift_Top_10pct",
]

HOLDOUT_COLUMNS = [
    "Model",
    "Train_Cutoffs",
    "Test_Cutoff",
    "Test_Customers",
    "Target_Rate",
    "AUC",
    "F1_Default_0_50",
    "Macro_F1_Default_0_50",
    "Balanced_Accuracy_0_50",
    "Selected_Macro_F1",
    "Selected_Threshold",
    "Selected_Balanced_Accuracy",
    "Recall_Class_0",
    "Recall_Class_1",
    "Precision_Top_10pct",
    "Lift_Top_10pct",
    "Precision_Top_20pct",
    "Lift_Top_20pct",
]

SEGMENT_METRIC_COLUMNS = [
    "Model",
    "Segment",
    "Customers",
    "Target_Rate",
    *METRICS,
    "Avg_Purchase_Probability",
]

# Default windows: features look back 120 days, the label looks 90 days ahead.
LOOKBACK_DAYS = 120
HORIZON_DAYS = 90

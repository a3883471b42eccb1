"""Point-in-time customer snapshots.

For each cutoff ``c`` every customer with any clean line in the observation
window gets one row of features from that window and a label from the next
``horizon`` days. A purchase is a line with ``Quantity > 0`` and
``Is_Return = 0``; the age of a line is the whole days from its time to ``c``.

The plan adds lines up per invoice and day, which reduces an account holding a
large share of all lines before any shuffle, and deals the sums by customer. Only
then a broadcast join with the day grid repeats them for every cutoff, followed by
a chain of aggregations: per (customer, cutoff, invoice), per distinct purchase
time, then per (customer, cutoff). All of these and the ordered window for purchase
gaps stay within a customer, so the repeated rows are never shuffled. Distinct
product counts are a second, purchase-only scan joined on the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.dates import half_day, midnight, plus_days, whole_days
from rebuy.functions.text import contains_return_mark
from rebuy.operators.calendar import lines_by_window, within_windows
from rebuy.operators.cleaning import ensure_line_values
from rebuy.schema import HORIZON_DAYS, LOOKBACK_DAYS, PANEL_COLUMNS

TRAILING_DAYS = (60, 90)
KEYS = ["CustomerID", "Cutoff_Date"]
# Prices have four decimals: money inside the snapshot build is in 1/10^4 units.
MONEY_SCALE = 10_000


def money(units: Column) -> Column:
    """Whole ten-thousandths back to currency as a double (correctly rounded)."""
    return units.cast("double") / F.lit(float(MONEY_SCALE))


def is_purchase(quantity: Column, is_return: Column) -> Column:
    return (quantity > 0) & (is_return == 0)


def is_label_line(invoice: Column, quantity: Column) -> Column:
    """A repeat purchase: positive units on an invoice with no upper-case C."""
    return (quantity > 0) & ~contains_return_mark(invoice)


def measured_lines(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean lines with their purchase and label flags, exact money and the columns in ``keep``.

    Money is carried as exact whole ten-thousandths in ``long`` columns
    (``spend_units`` and ``gross_units``, the line's total and gross spend
    times 10^4): prices have four
    decimals, so every line value and every sum is an exact integer, and long
    sums avoid the slow arbitrary-precision path of wide decimals. An
    overflow fails the job instead of wrapping.
    """
    price = F.round(F.col("UnitPrice").cast("double") * F.lit(MONEY_SCALE)).cast("long")
    qty = F.col("Quantity")
    return ensure_line_values(clean).select(
        "CustomerID",
        "InvoiceNo",
        "StockCode",
        "InvoiceDate",
        (qty * price).alias("spend_units"),
        F.when(F.col("Is_Return") == 0, F.abs(qty) * price).otherwise(F.lit(0).cast("long")).alias("gross_units"),
        "Gross_Quantity",
        is_purchase(qty, F.col("Is_Return")).alias("buys"),
        is_label_line(F.col("InvoiceNo"), qty).alias("repeats"),
        *keep,
    )


def _by_customer(rows: DataFrame) -> DataFrame:
    """Rows dealt by customer for the work after they are repeated for every cutoff.

    The number of partitions is fixed, because merging those that are small before the
    rows are repeated would make them too large after it.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "CustomerID")


def _with_windows(rows: DataFrame, cutoffs: list[dt.date], lookback_days: int, horizon_days: int) -> DataFrame:
    """Rows paired with cutoffs, with purchase, label and age columns."""
    paired = lines_by_window(rows, cutoffs, lookback_days, horizon_days)
    # Whole days from the line to the cutoff: the day offset, one less when the
    # line is later than 00:00 on its day.
    age = -F.col("offset") - (~F.col("at_midnight")).cast("int")
    return (
        paired.withColumn("purchase", F.col("in_obs") & F.col("buys"))
        .withColumn("label_line", F.col("in_label") & F.col("repeats"))
        .withColumn("age", F.when(F.col("in_obs"), age))
        .drop("buys", "repeats", "offset", "at_midnight")
    )


def windowed_invoices(
    clean: DataFrame,
    cutoffs: list[dt.date],
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Sums of each invoice's lines per day, paired with cutoffs; lines that differ in ``keep`` stay apart.

    Windows start and end at midnight, so lines of one day share their windows,
    except that those at 00:00 can differ from the rest.
    """
    day_part = half_day(F.col("InvoiceDate"))
    sums = (
        measured_lines(within_windows(clean, cutoffs, lookback_days, horizon_days), keep)
        .groupBy("CustomerID", "InvoiceNo", day_part.alias("day_part"), "buys", "repeats", *keep)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.sum(c).alias(c) for c in ("spend_units", "gross_units", "Gross_Quantity")],
            F.min("InvoiceDate").alias("first_time"),
            F.max("InvoiceDate").alias("last_time"),
        )
        .withColumnRenamed("day_part", "InvoiceDate")
    )
    return _with_windows(_by_customer(sums), cutoffs, lookback_days, horizon_days)


def windowed_products(
    clean: DataFrame, cutoffs: list[dt.date], lookback_days: int = LOOKBACK_DAYS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Products that customers bought within the observation windows, once per day and values of ``keep``."""
    bought = measured_lines(within_windows(clean, cutoffs, lookback_days, 0), keep).where("buys")
    days = bought.select("CustomerID", "StockCode", half_day(F.col("InvoiceDate")).alias("InvoiceDate"), *keep).distinct()
    return lines_by_window(_by_customer(days), cutoffs, lookback_days, horizon_days=0).select(*KEYS, "StockCode", *keep)


def invoice_facts(
    windowed: DataFrame, trailing_days: tuple[int, ...] = TRAILING_DAYS, keys: list[str] = KEYS
) -> DataFrame:
    """One row per (customer, cutoff, invoice) seen in either window."""
    p = F.col("purchase")
    obs = F.col("in_obs")
    aggs = [
        F.coalesce(F.sum(F.when(obs, F.col("lines"))), F.lit(0)).alias("obs_lines"),
        F.sum(F.when(obs, F.col("spend_units"))).alias("net"),
        F.sum(F.when(obs, F.col("gross_units"))).alias("gross"),
        F.sum(F.when(obs, F.col("Gross_Quantity"))).alias("gross_qty"),
        F.bool_or(p).alias("is_purchase"),
        F.min(F.when(p, F.col("first_time"))).alias("purchase_time"),
        F.max(F.when(p, F.col("last_time"))).alias("last_purchase_time"),
        F.min(F.when(p, F.col("age"))).alias("min_age"),
        F.max(F.when(p, F.col("age"))).alias("max_age"),
        F.min(F.when(F.col("label_line"), F.col("first_time"))).alias("first_label_time"),
    ]
    for n in trailing_days:
        recent = p & (F.col("age") <= n)
        aggs.append(F.bool_or(recent).alias(f"recent_{n}"))
        aggs.append(F.sum(F.when(recent, F.col("spend_units"))).alias(f"recent_spend_{n}"))
    return windowed.groupBy(*keys, "InvoiceNo").agg(*aggs)


def purchase_gaps(invoices: DataFrame) -> DataFrame:
    """Each purchase invoice of a window with the days since the previous one.

    Among invoices at the same time one takes the gap from the previous time
    and the others 0, so the gaps of a customer and cutoff form the same
    multiset as any ordering of equal times would give.
    """
    purchases = invoices.where("is_purchase").select(*KEYS, "InvoiceNo", "purchase_time")
    times = purchases.groupBy(*KEYS, "purchase_time").agg(F.min("InvoiceNo").alias("lead_invoice"))
    order = Window.partitionBy(*KEYS).orderBy("purchase_time")
    times = times.withColumn("gap", whole_days(F.lag("purchase_time").over(order), F.col("purchase_time")))
    joined = purchases.join(times, [*KEYS, "purchase_time"])
    return joined.select(
        *KEYS,
        "InvoiceNo",
        F.col("purchase_time").alias("Invoice_Time"),
        F.when(F.col("InvoiceNo") == F.col("lead_invoice"), F.col("gap"))
        .otherwise(F.lit(0).cast("bigint"))
        .cast("bigint")
        .alias("Days_Between"),
    )


def _sample_std(n_gaps: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from exact integer sums."""
    m = n_gaps.cast("decimal(38,0)")
    num = m * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    var = num.cast("double") / (n_gaps.cast("double") * (n_gaps - 1).cast("double"))
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def snapshot_facts(
    clean: DataFrame,
    cutoffs: list[dt.date],
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
    trailing_days: tuple[int, ...] = TRAILING_DAYS,
) -> DataFrame:
    """All snapshot columns plus purchase dates and the first label time.

    Extra columns: ``Lines``, ``Invoices``, ``First_Purchase_Date``,
    ``Last_Purchase_Date`` and ``First_Label_Time`` (null without a label).
    """
    invoices = windowed_invoices(clean, cutoffs, lookback_days, horizon_days)
    products = windowed_products(clean, cutoffs, lookback_days)
    return facts_of_windows(invoices, products, KEYS, lookback_days, trailing_days)


def facts_of_windows(
    windowed: DataFrame,
    bought: DataFrame,
    keys: list[str],
    lookback_days: int = LOOKBACK_DAYS,
    trailing_days: tuple[int, ...] = TRAILING_DAYS,
) -> DataFrame:
    """Snapshot columns of invoices and products already paired with cutoffs, one row per ``keys`` (customer and cutoff at least)."""
    invoices = invoice_facts(windowed, trailing_days, keys)

    # Second level: invoices sharing a purchase time (non-purchase invoices
    # share the null time). Its rows per customer and cutoff are bounded by the
    # distinct purchase times, so the ordered window below stays small.
    sums = [
        F.sum("obs_lines").alias("lines"),
        F.count_if(F.col("obs_lines") > 0).alias("invoices"),
        F.count_if("is_purchase").alias("purchases"),
        F.sum("net").alias("net"),
        F.sum("gross").alias("gross"),
        F.sum("gross_qty").alias("gross_qty"),
        F.min("min_age").alias("min_age"),
        F.max("max_age").alias("max_age"),
        F.max("last_purchase_time").alias("last_purchase"),
        F.min("first_label_time").alias("first_label"),
    ]
    for n in trailing_days:
        sums.append(F.count_if(f"recent_{n}").alias(f"recent_{n}"))
        sums.append(F.sum(f"recent_spend_{n}").alias(f"spend_{n}"))
    by_time = invoices.groupBy(*keys, "purchase_time").agg(*sums)
    order = Window.partitionBy(*keys).orderBy("purchase_time")
    by_time = by_time.withColumn(
        "gap",
        F.when(
            F.col("purchase_time").isNotNull(),
            whole_days(F.lag("purchase_time").over(order), F.col("purchase_time")),
        ),
    )

    aggs = [
        F.sum("lines").alias("Lines"),
        F.sum("invoices").alias("Invoices"),
        F.sum("purchases").alias("Frequency"),
        F.sum("net").alias("net"),
        F.sum("gross").alias("gross"),
        F.sum("gross_qty").alias("gross_qty"),
        F.min("min_age").alias("min_age"),
        F.max("max_age").alias("max_age"),
        F.min("purchase_time").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.min("first_label").alias("First_Label_Time"),
        F.sum("purchases").alias("purchase_invoices"),
        # Invoices sharing a time add zero gaps, so an empty sum is 0, not null.
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gap_sum"),
        F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("gap_sq_sum"),
    ]
    for n in trailing_days:
        aggs.append(F.sum(f"recent_{n}").alias(f"Freq_Last_{n}D"))
        aggs.append(F.sum(f"spend_{n}").alias(f"spend_{n}"))
    customers = by_time.groupBy(*keys).agg(*aggs).where(F.col("Lines") > 0)

    products = (
        bought.select(*keys, "StockCode")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("Unique_Products"))
    )

    facts = customers.join(products, keys, "left")

    c_ts = midnight(F.col("Cutoff_Date"))
    window_start = plus_days(c_ts, -lookback_days)
    recency = F.coalesce(F.col("min_age"), F.lit(lookback_days + 30)).cast("bigint")
    lifetime = F.greatest(F.coalesce(F.col("max_age"), F.lit(lookback_days)), F.lit(0)).cast("bigint")
    n_inv = F.coalesce(F.col("purchase_invoices"), F.lit(0))
    n_gaps = n_inv - 1
    interval_mean = F.when(
        n_inv >= 2, F.col("gap_sum").cast("double") / n_gaps.cast("double")
    ).otherwise(F.lit(float(lookback_days)))
    interval_std = F.when(n_inv >= 3, _sample_std(n_gaps, F.col("gap_sum"), F.col("gap_sq_sum"))).otherwise(
        F.lit(0.0)
    )
    gross_qty = F.coalesce(F.col("gross_qty"), F.lit(0)).cast("bigint")
    invoices_n = F.col("Invoices")
    per_invoice = F.greatest(invoices_n, F.lit(1)).cast("double")
    unique_products = F.coalesce(F.col("Unique_Products"), F.lit(0)).cast("bigint")

    out = facts.select(
        *keys,
        F.month("Cutoff_Date").cast("int").alias("Cutoff_Month"),
        recency.alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        money(F.col("net")).alias("Net_Monetary"),
        F.coalesce(money(F.col("gross")), F.lit(0.0)).alias("Gross_Monetary"),
        gross_qty.alias("Gross_Quantity"),
        unique_products.alias("Unique_Products"),
        (F.col("Lines").cast("double") / invoices_n.cast("double")).alias("Avg_Basket_Size"),
        (gross_qty.cast("double") / per_invoice).alias("Mean_Quantity_Per_Invoice"),
        (F.coalesce(money(F.col("gross")), F.lit(0.0)) / per_invoice).alias("Mean_Spend_Per_Invoice"),
        (unique_products.cast("double") / (gross_qty.cast("double") + F.lit(0.00001))).alias("Diversity_Score"),
        interval_mean.alias("Purchase_Interval_Mean"),
        interval_std.alias("Purchase_Interval_Std"),
        (recency.cast("double") / (interval_mean + F.lit(1.0))).alias("Recency_vs_Cadence"),
        *[
            c
            for n in trailing_days
            for c in (
                F.col(f"Freq_Last_{n}D").cast("bigint").alias(f"Freq_Last_{n}D"),
                F.coalesce(money(F.col(f"spend_{n}")), F.lit(0.0)).alias(f"Spend_Last_{n}D"),
            )
        ],
        lifetime.alias("Lifetime_Days"),
        (recency.cast("double") / (lifetime + 1).cast("double")).alias("Customer_Age_Ratio"),
        F.col("First_Label_Time").isNotNull().cast("int").alias("Target"),
        F.col("Lines").cast("bigint").alias("Lines"),
        invoices_n.cast("bigint").alias("Invoices"),
        F.coalesce(F.col("first_purchase"), window_start).alias("First_Purchase_Date"),
        F.coalesce(F.col("last_purchase"), window_start).alias("Last_Purchase_Date"),
        "First_Label_Time",
    )
    return out


def panel_from_facts(facts: DataFrame) -> DataFrame:
    """The 23 panel columns in order."""
    return facts.select(*PANEL_COLUMNS)


def build_panel(
    clean: DataFrame,
    cutoffs: list[dt.date],
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """The snapshot panel: one row per (CustomerID, Cutoff_Date)."""
    return panel_from_facts(snapshot_facts(clean, cutoffs, lookback_days, horizon_days))


def invoice_timeline(clean: DataFrame) -> DataFrame:
    """Each customer's purchase invoices over the whole clean history."""
    lines = ensure_line_values(clean)
    return (
        lines.where(is_purchase(F.col("Quantity"), F.col("Is_Return")))
        .groupBy("CustomerID", "InvoiceNo")
        .agg(
            F.min("InvoiceDate").alias("Invoice_Time"),
            F.count(F.lit(1)).cast("bigint").alias("Lines"),
            F.sum("Quantity").cast("bigint").alias("Units"),
            F.sum("TotalSpend").cast("decimal(38,4)").alias("Spend"),
        )
    )


def window_purchase_gaps(
    clean: DataFrame,
    cutoffs: list[dt.date],
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Gaps between consecutive purchase invoices within each snapshot window."""
    return purchase_gaps(invoice_facts(windowed_invoices(clean, cutoffs, lookback_days, horizon_days)))


def label_horizon_rates(
    facts: DataFrame, horizons: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Repeat rates per cutoff for shorter label horizons.

    Uses the first qualifying label time of each snapshot row, so one pass
    over the panel serves every horizon up to the one the panel was built with.
    """
    c_ts = midnight(F.col("Cutoff_Date"))
    aggs = [F.count(F.lit(1)).alias("Customers")]
    for h in horizons:
        aggs.append(
            F.count_if(F.col("First_Label_Time") <= plus_days(c_ts, h)).alias(f"r_{h}")
        )
    per_cutoff = facts.groupBy("Cutoff_Date").agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(h).alias("Horizon"), F.col(f"r_{h}").alias("Repeaters")) for h in horizons])
    )
    return per_cutoff.select("Cutoff_Date", "Customers", rows.alias("h")).select(
        "Cutoff_Date",
        F.col("h.Horizon").cast("int").alias("Horizon"),
        F.col("Customers").cast("bigint").alias("Customers"),
        F.col("h.Repeaters").cast("bigint").alias("Repeaters"),
        (F.col("h.Repeaters") / F.col("Customers")).cast("double").alias("Repeat_Rate"),
    )


def snapshot_sql(clean_sql: str, cutoffs_sql: str, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS) -> str:
    """Reference SQL (DuckDB) for the snapshot panel plus First/Last purchase dates.

    ``clean_sql`` yields clean lines, ``cutoffs_sql`` one ``Cutoff_Date`` per row.
    """
    return f"""
WITH clean AS ({clean_sql}),
cal AS (SELECT DISTINCT Cutoff_Date, CAST(Cutoff_Date AS TIMESTAMP) AS cts FROM ({cutoffs_sql})),
obs AS (
  SELECT c.Cutoff_Date, c.cts, l.* FROM cal c JOIN clean l
    ON l.InvoiceDate >= c.cts - INTERVAL {lookback_days} DAY AND l.InvoiceDate <= c.cts
),
pur AS (SELECT *, date_sub('day', InvoiceDate, cts) AS age FROM obs WHERE Quantity > 0 AND Is_Return = 0),
base AS (
  SELECT CustomerID, Cutoff_Date, any_value(cts) AS cts, count(*) AS lines, count(DISTINCT InvoiceNo) AS inv,
         sum(TotalSpend) AS net, sum(Gross_Spend) AS gross, sum(Gross_Quantity) AS gq
  FROM obs GROUP BY ALL
),
ps AS (
  SELECT CustomerID, Cutoff_Date, min(age) AS rec, max(age) AS life, count(DISTINCT InvoiceNo) AS freq,
         count(DISTINCT StockCode) AS prods, min(InvoiceDate) AS first_p, max(InvoiceDate) AS last_p,
         count(DISTINCT CASE WHEN age <= 60 THEN InvoiceNo END) AS f60,
         count(DISTINCT CASE WHEN age <= 90 THEN InvoiceNo END) AS f90,
         sum(CASE WHEN age <= 60 THEN TotalSpend END) AS s60,
         sum(CASE WHEN age <= 90 THEN TotalSpend END) AS s90
  FROM pur GROUP BY ALL
),
invt AS (SELECT CustomerID, Cutoff_Date, InvoiceNo, min(InvoiceDate) AS t FROM pur GROUP BY ALL),
gaps AS (
  SELECT CustomerID, Cutoff_Date,
         date_sub('day', lag(t) OVER (PARTITION BY CustomerID, Cutoff_Date ORDER BY t, InvoiceNo), t) AS g
  FROM invt
),
cad AS (SELECT CustomerID, Cutoff_Date, count(*) AS n, avg(g) AS m, stddev_samp(g) AS s FROM gaps GROUP BY ALL),
lab AS (
  SELECT DISTINCT c.Cutoff_Date, l.CustomerID FROM cal c JOIN clean l
    ON l.InvoiceDate > c.cts AND l.InvoiceDate <= c.cts + INTERVAL {horizon_days} DAY
  WHERE l.Quantity > 0 AND NOT contains(l.InvoiceNo, 'C')
),
f AS (
  SELECT b.CustomerID, b.Cutoff_Date, b.cts,
         coalesce(ps.rec, {lookback_days + 30})::BIGINT AS Recency,
         coalesce(ps.freq, 0)::BIGINT AS Frequency,
         b.net::DOUBLE AS Net_Monetary, b.gross::DOUBLE AS Gross_Monetary, b.gq::BIGINT AS Gross_Quantity,
         coalesce(ps.prods, 0)::BIGINT AS Unique_Products,
         b.lines::DOUBLE / b.inv AS Avg_Basket_Size,
         b.gq::DOUBLE / greatest(b.inv, 1) AS Mean_Quantity_Per_Invoice,
         b.gross::DOUBLE / greatest(b.inv, 1) AS Mean_Spend_Per_Invoice,
         CASE WHEN cad.n >= 2 THEN cad.m ELSE {float(lookback_days)} END AS Purchase_Interval_Mean,
         CASE WHEN cad.n >= 3 THEN cad.s ELSE 0.0 END AS Purchase_Interval_Std,
         coalesce(ps.f60, 0)::BIGINT AS Freq_Last_60D, coalesce(ps.f90, 0)::BIGINT AS Freq_Last_90D,
         coalesce(ps.s60, 0)::DOUBLE AS Spend_Last_60D, coalesce(ps.s90, 0)::DOUBLE AS Spend_Last_90D,
         greatest(coalesce(ps.life, {lookback_days}), 0)::BIGINT AS Lifetime_Days,
         CASE WHEN lab.CustomerID IS NULL THEN 0 ELSE 1 END::INTEGER AS Target,
         coalesce(ps.first_p, b.cts - INTERVAL {lookback_days} DAY) AS First_Purchase_Date,
         coalesce(ps.last_p, b.cts - INTERVAL {lookback_days} DAY) AS Last_Purchase_Date
  FROM base b
  LEFT JOIN ps USING (CustomerID, Cutoff_Date)
  LEFT JOIN cad USING (CustomerID, Cutoff_Date)
  LEFT JOIN lab USING (CustomerID, Cutoff_Date)
)
SELECT CustomerID, Cutoff_Date, month(Cutoff_Date)::INTEGER AS Cutoff_Month, Recency, Frequency,
       Net_Monetary, Gross_Monetary, Gross_Quantity, Unique_Products, Avg_Basket_Size,
       Mean_Quantity_Per_Invoice, Mean_Spend_Per_Invoice,
       Unique_Products::DOUBLE / (Gross_Quantity::DOUBLE + 0.00001) AS Diversity_Score,
       Purchase_Interval_Mean, Purchase_Interval_Std,
       Recency::DOUBLE / (Purchase_Interval_Mean + 1.0) AS Recency_vs_Cadence,
       Freq_Last_60D, Freq_Last_90D, Spend_Last_60D, Spend_Last_90D, Lifetime_Days,
       Recency::DOUBLE / (Lifetime_Days + 1) AS Customer_Age_Ratio, Target,
       First_Purchase_Date, Last_Purchase_Date
FROM f
"""

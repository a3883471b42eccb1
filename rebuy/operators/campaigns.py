"""Campaign planning: buyers and spend within reach of each contact budget, and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.dates import midnight, plus_days
from rebuy.operators.cleaning import MONEY_TYPE
from rebuy.operators.ranking import rank_within
from rebuy.operators.snapshots import is_label_line, is_purchase
from rebuy.schema import HORIZON_DAYS

BUDGETS = tuple(range(10, 101, 10))


def contact_list(scored: DataFrame) -> DataFrame:
    """Scored customers of each date ranked by probability, highest first, ties to the smaller id."""
    order = [F.col("Purchase_Probability").desc(), F.col("CustomerID").asc()]
    return rank_within(scored, ["Cutoff_Date"], order, name="Contact_Rank")


def spend_after(clean: DataFrame, customers: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Spend of each (CustomerID, Cutoff_Date) on repeat purchases within the label window.

    Lines are added up per customer and time before they meet the dates, so an
    account with a large share of all lines is small by then.
    """
    per_time = (
        clean.where(is_label_line(F.col("InvoiceNo"), F.col("Quantity")))
        .groupBy("CustomerID", "InvoiceDate")
        .agg(F.sum("TotalSpend").cast(MONEY_TYPE).alias("spend"))
    )
    start = midnight(F.col("Cutoff_Date"))
    inside = (F.col("InvoiceDate") > start) & (F.col("InvoiceDate") <= plus_days(start, horizon_days))
    return (
        customers.select("CustomerID", "Cutoff_Date")
        .join(per_time, "CustomerID")
        .where(inside)
        .groupBy("CustomerID", "Cutoff_Date")
        .agg(F.sum("spend").cast(MONEY_TYPE).alias("Spend_After"))
    )


def campaign_reach(contacts: DataFrame, spend: DataFrame, budgets: tuple[int, ...] = BUDGETS) -> DataFrame:
    """Buyers and spend among the first ``budget`` percent of each date's contact list.

    Every customer falls into the smallest budget that reaches it; sums of these
    bands, at most one row per date and budget, then run up over the budgets.
    """
    sizes = contacts.groupBy("Cutoff_Date").agg(F.count(F.lit(1)).alias("N"))
    reach = lambda percent: F.expr(f"(N * {percent} + 99) div 100")
    band = F.coalesce(*[F.when(F.col("Contact_Rank") <= reach(b), F.lit(b)) for b in budgets])
    bands = (
        contacts.join(sizes, "Cutoff_Date")
        .join(spend, ["CustomerID", "Cutoff_Date"], "left")
        .groupBy("Cutoff_Date", band.alias("Budget_Pct"))
        .agg(F.sum("Target").alias("buyers"), F.sum("Spend_After").alias("spend"))
    )
    # A small date can leave budgets without a customer of their own.
    grid = sizes.select("Cutoff_Date", "N", F.explode(F.array(*map(F.lit, budgets))).alias("Budget_Pct"))
    upward = Window.partitionBy("Cutoff_Date").orderBy("Budget_Pct")
    sums = grid.join(bands, ["Cutoff_Date", "Budget_Pct"], "left").select(
        "Cutoff_Date",
        F.col("Budget_Pct").cast("int"),
        F.expr("(N * Budget_Pct + 99) div 100").alias("Contacted"),
        F.coalesce(F.sum("buyers").over(upward), F.lit(0)).cast("bigint").alias("Buyers_Reached"),
        F.coalesce(F.sum("spend").over(upward), F.lit(0)).cast(MONEY_TYPE).alias("Spend_Reached"),
    )
    everyone = Window.partitionBy("Cutoff_Date")

    def share(column: str) -> F.Column:
        whole = F.max(F.when(F.col("Budget_Pct") == 100, F.col(column))).over(everyone)
        return F.when(whole != 0, F.col(column).cast("double") / whole.cast("double"))

    return sums.withColumns({"Buyer_Share": share("Buyers_Reached"), "Spend_Share": share("Spend_Reached")})


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy in each later month.

    Every cohort has a row for every month up to the last purchase of any
    customer, so months without buyers show as 0.
    """
    purchases = clean.where(is_purchase(F.col("Quantity"), F.col("Is_Return")))
    monthly = purchases.groupBy("CustomerID", F.trunc(F.to_date("InvoiceDate"), "MM").alias("month")).agg(F.sum("TotalSpend").alias("spend"))
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    since = F.months_between("month", "Cohort_Month").cast("int")
    active = (
        monthly.withColumn("Cohort_Month", first)
        .groupBy("Cohort_Month", since.alias("Months_Since"))
        .agg(F.count(F.lit(1)).alias("Active_Customers"), F.sum("spend").alias("Spend"))
    )
    # From here on there is one row per cohort and month at most.
    cohorts = active.where("Months_Since = 0").select("Cohort_Month", F.col("Active_Customers").alias("Cohort_Customers"))
    last = active.agg(F.max(F.add_months("Cohort_Month", F.col("Months_Since"))).alias("last"))
    months = F.sequence(F.lit(0), F.months_between("last", "Cohort_Month").cast("int"))
    grid = cohorts.join(F.broadcast(last)).select("Cohort_Month", "Cohort_Customers", F.explode(months).alias("Months_Since"))
    found = grid.join(active, ["Cohort_Month", "Months_Since"], "left")
    buyers = F.coalesce(F.col("Active_Customers"), F.lit(0))
    return found.select(
        "Cohort_Month",
        F.col("Months_Since").cast("int"),
        F.col("Cohort_Customers").cast("bigint"),
        buyers.cast("bigint").alias("Active_Customers"),
        (buyers / F.col("Cohort_Customers")).alias("Retention"),
        F.coalesce(F.col("Spend"), F.lit(0)).cast(MONEY_TYPE).alias("Spend"),
    )

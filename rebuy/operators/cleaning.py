"""Cleaning invoice lines: drop unusable lines, split sales from returns.

A clean line has a customer and a positive price. Invoice and stock codes
lose surrounding white space (case is kept), prices become exact decimals,
and each line gets signed and absolute values split by its return flag.
Repeated lines are kept: the source has no line key, so two equal lines may
be two real sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.text import starts_with_return_mark, strip_whitespace
from rebuy.schema import CLEAN_COLUMNS, DERIVED_COLUMNS, RAW_COLUMNS

PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"


def price_is_positive(price: Column) -> Column:
    """Null, NaN, zero and negative prices are unusable (NaN > 0 is true in Spark)."""
    return price.isNotNull() & ~F.isnan(price) & (price > 0)


def derive_line_values(lines: DataFrame) -> DataFrame:
    """Add the return flag and the money and unit splits to typed lines.

    Expects a trimmed ``InvoiceNo``, ``Quantity`` and a decimal ``UnitPrice``.
    A negative quantity on a non-return line adds positive gross spend and no
    units, as the source system counts it.
    """
    qty = F.col("Quantity")
    price = F.col("UnitPrice")
    is_return = starts_with_return_mark(F.col("InvoiceNo")).cast("int")
    zero = F.lit(0).cast(MONEY_TYPE)
    line_amount = (F.abs(qty).cast("decimal(20,0)") * price).cast(MONEY_TYPE)
    return (
        lines.withColumn("Is_Return", is_return)
        .withColumn("TotalSpend", (qty.cast("decimal(20,0)") * price).cast(MONEY_TYPE))
        .withColumn("Line_Amount", line_amount)
        .withColumn("Gross_Spend", F.when(F.col("Is_Return") == 0, F.col("Line_Amount")).otherwise(zero))
        .withColumn("Return_Amount", F.when(F.col("Is_Return") == 1, F.col("Line_Amount")).otherwise(zero))
        .withColumn(
            "Gross_Quantity",
            F.when(F.col("Is_Return") == 0, F.greatest(qty, F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")),
        )
        .withColumn(
            "Return_Quantity",
            F.when(F.col("Is_Return") == 1, F.abs(qty)).otherwise(F.lit(0).cast("bigint")),
        )
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Clean raw invoice lines (eight source columns, optional ``loaded_at``)."""
    if "loaded_at" not in raw.columns:
        raw = raw.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    kept = raw.where(F.col("CustomerID").isNotNull() & price_is_positive(F.col("UnitPrice")))
    typed = kept.select(
        strip_whitespace("InvoiceNo").alias("InvoiceNo"),
        strip_whitespace("StockCode").alias("StockCode"),
        F.coalesce(F.col("Description"), F.lit("nan")).alias("Description"),
        F.col("Quantity").cast("bigint").alias("Quantity"),
        F.col("InvoiceDate").cast("timestamp_ntz").alias("InvoiceDate"),
        F.col("UnitPrice").cast(PRICE_TYPE).alias("UnitPrice"),
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.col("Country"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    return derive_line_values(typed).select(*CLEAN_COLUMNS)


def ensure_line_values(lines: DataFrame) -> DataFrame:
    """Derive any missing return flag or value split by the cleaning rules.

    Snapshot jobs accept clean tables written before the splits existed.
    """
    missing = [c for c in DERIVED_COLUMNS if c not in lines.columns]
    if not missing:
        return lines
    base = lines
    if "UnitPrice" in base.columns:
        base = base.withColumn("UnitPrice", F.col("UnitPrice").cast(PRICE_TYPE))
    derived = derive_line_values(base)
    keep = [c for c in lines.columns if c not in missing]
    return derived.select(*keep, *missing)


def line_quality(raw: DataFrame) -> DataFrame:
    """Count raw lines by the first cleaning rule that removes them.

    Always three rows: ``missing_customer``, ``price_not_positive``, ``kept``.
    """
    missing_customer = F.col("CustomerID").isNull()
    bad_price = ~price_is_positive(F.col("UnitPrice"))
    counts = raw.agg(
        F.count_if(missing_customer).alias("missing_customer"),
        F.count_if(~missing_customer & bad_price).alias("price_not_positive"),
        F.count_if(~missing_customer & ~bad_price).alias("kept"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("Reason"), F.col(name).cast("bigint").alias("Lines"))
                    for name in ("missing_customer", "price_not_positive", "kept")
                ]
            )
        ).alias("r")
    ).select("r.Reason", "r.Lines")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines equal in all eight source columns that occur at least twice.

    Values compare as stored: no trimming, nulls equal nulls, NaN equals NaN.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("Copies"),
            F.count_distinct("loaded_at").alias("Distinct_Loads"),
        )
        .where(F.col("Copies") >= 2)
    )


def return_split_summary(clean: DataFrame) -> DataFrame:
    """Lifetime sales and returns per customer over clean lines.

    Invoices are counted at invoice grain first, so a customer with a huge
    number of lines still aggregates map-side before the customer shuffle.
    """
    per_invoice = clean.groupBy("CustomerID", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("Is_Return").alias("is_return"),
        F.sum("TotalSpend").alias("net"),
        F.sum("Gross_Spend").alias("gross"),
        F.sum("Return_Amount").alias("returned"),
        F.sum("Gross_Quantity").alias("gross_qty"),
        F.sum("Return_Quantity").alias("return_qty"),
    )
    per_customer = per_invoice.groupBy("CustomerID").agg(
        F.sum("lines").alias("Lines"),
        F.count_if(F.col("is_return") == 0).alias("Sale_Invoices"),
        F.count_if(F.col("is_return") == 1).alias("Return_Invoices"),
        F.sum("net").cast(MONEY_TYPE).alias("Net_Spend"),
        F.sum("gross").cast(MONEY_TYPE).alias("Gross_Spend"),
        F.sum("returned").cast(MONEY_TYPE).alias("Return_Amount"),
        F.sum("gross_qty").cast("bigint").alias("Gross_Quantity"),
        F.sum("return_qty").cast("bigint").alias("Return_Quantity"),
    )
    moved = F.col("Gross_Spend") + F.col("Return_Amount")
    share = F.when(moved != 0, F.col("Return_Amount").cast("double") / moved.cast("double"))
    return per_customer.withColumn("Return_Share", share).select(
        "CustomerID",
        F.col("Lines").cast("bigint"),
        F.col("Sale_Invoices").cast("bigint"),
        F.col("Return_Invoices").cast("bigint"),
        "Net_Spend",
        "Gross_Spend",
        "Return_Amount",
        "Gross_Quantity",
        "Return_Quantity",
        "Return_Share",
    )


# Text formats accepted in the web-shop export.
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _missing_text(value: Column) -> Column:
    return (value == "") | (F.lower(value) == "nan")


def parse_text_lines(text: DataFrame) -> DataFrame:
    """Type the all-text export and mark each row's failing columns.

    Returns the typed eight columns plus the original text of the four parsed
    fields and ``Failed_Columns`` (empty when the row parses).
    """
    qty = strip_whitespace("Quantity")
    when_text = strip_whitespace("InvoiceDate")
    price = strip_whitespace("UnitPrice")
    customer = strip_whitespace("CustomerID")

    qty_value = F.when(qty.rlike(_INTEGER), F.expr("try_cast(q_text as bigint)"))
    ts_value = F.when(
        when_text.rlike(_TIMESTAMP),
        F.expr("try_cast(d_text AS timestamp_ntz)"),
    )
    price_value = F.when(price.rlike(_DECIMAL), F.expr("try_cast(p_text as double)"))
    customer_value = F.when(
        customer.rlike(_WHOLE_NUMBER), F.expr("try_cast(try_cast(c_text as decimal(38,0)) as bigint)")
    )

    staged = text.select(
        *RAW_COLUMNS,
        qty.alias("q_text"),
        when_text.alias("d_text"),
        price.alias("p_text"),
        customer.alias("c_text"),
    )
    typed = staged.select(
        "*",
        qty_value.alias("q_val"),
        ts_value.alias("d_val"),
        F.when(~_missing_text(F.col("p_text")), price_value).alias("p_val"),
        F.when(~_missing_text(F.col("c_text")), customer_value).alias("c_val"),
    )
    qty_bad = F.col("Quantity").isNull() | F.col("q_val").isNull()
    date_bad = F.col("InvoiceDate").isNull() | F.col("d_val").isNull()
    price_bad = F.col("UnitPrice").isNotNull() & ~_missing_text(F.col("p_text")) & F.col("p_val").isNull()
    customer_bad = (
        F.col("CustomerID").isNotNull() & ~_missing_text(F.col("c_text")) & F.col("c_val").isNull()
    )
    failed = F.concat_ws(
        ",",
        F.when(qty_bad, F.lit("Quantity")),
        F.when(date_bad, F.lit("InvoiceDate")),
        F.when(price_bad, F.lit("UnitPrice")),
        F.when(customer_bad, F.lit("CustomerID")),
    )
    return typed.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("q_val").alias("Quantity_Value"),
        F.col("d_val").alias("InvoiceDate_Value"),
        F.col("p_val").alias("UnitPrice_Value"),
        F.col("c_val").alias("CustomerID_Value"),
        "Country",
        F.col("Quantity").alias("Quantity_Text"),
        F.col("InvoiceDate").alias("InvoiceDate_Text"),
        F.col("UnitPrice").alias("UnitPrice_Text"),
        F.col("CustomerID").alias("CustomerID_Text"),
        failed.alias("Failed_Columns"),
    )


def typed_text_lines(parsed: DataFrame) -> DataFrame:
    """Rows of the parsed export whose fields all parse, in the raw line schema."""
    return parsed.where(F.col("Failed_Columns") == "").select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity_Value").alias("Quantity"),
        F.col("InvoiceDate_Value").alias("InvoiceDate"),
        F.col("UnitPrice_Value").alias("UnitPrice"),
        F.col("CustomerID_Value").alias("CustomerID"),
        "Country",
    )


def quarantined_text_lines(parsed: DataFrame) -> DataFrame:
    """Rows of the parsed export that fail, with their original text."""
    return parsed.where(F.col("Failed_Columns") != "").select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity_Text").alias("Quantity"),
        F.col("InvoiceDate_Text").alias("InvoiceDate"),
        F.col("UnitPrice_Text").alias("UnitPrice"),
        F.col("CustomerID_Text").alias("CustomerID"),
        "Country",
        "Failed_Columns",
    )


def clean_channels(shop_raw: DataFrame, web_typed: DataFrame) -> DataFrame:
    """Clean lines of both sales channels as one table with a ``Channel`` column.

    Web lines have no load time. Nothing is merged across channels.
    """
    shop = clean_lines(shop_raw).withColumn("Channel", F.lit("shop"))
    web = clean_lines(web_typed.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))).withColumn(
        "Channel", F.lit("web")
    )
    return shop.unionByName(web).select("Channel", *CLEAN_COLUMNS)


# Reference SQL (DuckDB dialect) stating the cleaning rules over a view named
# invoice_lines; used to check the Spark operators on real tables.
CLEAN_TRANSACTIONS_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, loaded_at,
       Is_Return, TotalSpend, Line_Amount,
       CASE WHEN Is_Return = 0 THEN Line_Amount ELSE CAST(0 AS DECIMAL(38,4)) END AS Gross_Spend,
       CASE WHEN Is_Return = 1 THEN Line_Amount ELSE CAST(0 AS DECIMAL(38,4)) END AS Return_Amount,
       CASE WHEN Is_Return = 0 THEN greatest(Quantity, 0) ELSE 0 END::BIGINT AS Gross_Quantity,
       CASE WHEN Is_Return = 1 THEN abs(Quantity) ELSE 0 END::BIGINT AS Return_Quantity
FROM (
  SELECT *, CASE WHEN starts_with(InvoiceNo, 'C') THEN 1 ELSE 0 END::INTEGER AS Is_Return,
         CAST(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice AS DECIMAL(38,4)) AS TotalSpend,
         CAST(CAST(abs(Quantity) AS DECIMAL(20,0)) * UnitPrice AS DECIMAL(38,4)) AS Line_Amount
  FROM (
    SELECT regexp_replace(InvoiceNo, '^\s+|\s+$', '', 'g') AS InvoiceNo,
           regexp_replace(StockCode, '^\s+|\s+$', '', 'g') AS StockCode,
           coalesce(Description, 'nan') AS Description,
           Quantity::BIGINT AS Quantity, InvoiceDate::TIMESTAMP AS InvoiceDate,
           CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice, CustomerID::BIGINT AS CustomerID, Country,
           loaded_at::TIMESTAMP AS loaded_at
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
  )
)
"""

LINE_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT CASE WHEN CustomerID IS NULL THEN 'missing_customer'
              WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0 THEN 'price_not_positive'
              ELSE 'kept' END AS Reason
  FROM invoice_lines
)
SELECT k.Reason, count(r.Reason)::BIGINT AS Lines
FROM (VALUES ('missing_customer'), ('price_not_positive'), ('kept')) k(Reason)
LEFT JOIN r ON r.Reason = k.Reason
GROUP BY k.Reason
"""

DUPLICATE_LINE_REPORT_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*)::BIGINT AS Copies, count(DISTINCT loaded_at)::BIGINT AS Distinct_Loads
FROM invoice_lines
GROUP BY ALL
HAVING count(*) >= 2
"""

RETURN_SPLIT_SUMMARY_SQL = rf"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CustomerID, count(*)::BIGINT AS Lines,
       count(DISTINCT CASE WHEN Is_Return = 0 THEN InvoiceNo END)::BIGINT AS Sale_Invoices,
       count(DISTINCT CASE WHEN Is_Return = 1 THEN InvoiceNo END)::BIGINT AS Return_Invoices,
       sum(TotalSpend) AS Net_Spend, sum(Gross_Spend) AS Gross_Spend, sum(Return_Amount) AS Return_Amount,
       sum(Gross_Quantity)::BIGINT AS Gross_Quantity, sum(Return_Quantity)::BIGINT AS Return_Quantity,
       CASE WHEN sum(Gross_Spend) + sum(Return_Amount) = 0 THEN NULL
            ELSE sum(Return_Amount)::DOUBLE / (sum(Gross_Spend) + sum(Return_Amount))::DOUBLE END AS Return_Share
FROM clean GROUP BY CustomerID
"""

_PARSED_TEXT_SQL = r"""
SELECT *,
  CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS qv,
  CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS dv,
  (p = '' OR lower(p) = 'nan') AS p_missing,
  CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p AS DOUBLE) END AS pv,
  (c = '' OR lower(c) = 'nan') AS c_missing,
  CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(c, '\.0*$', '') AS BIGINT) END AS cv
FROM (
  SELECT *, regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS q, regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS p, regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS c
  FROM invoice_lines_text
)
"""

INGEST_TEXT_EXPORT_SQL = rf"""
SELECT InvoiceNo, StockCode, Description, qv AS Quantity, dv AS InvoiceDate,
       CASE WHEN p_missing THEN NULL ELSE pv END AS UnitPrice,
       CASE WHEN c_missing THEN NULL ELSE cv END AS CustomerID, Country
FROM ({_PARSED_TEXT_SQL})
WHERE qv IS NOT NULL AND dv IS NOT NULL AND (p_missing OR pv IS NOT NULL) AND (c_missing OR cv IS NOT NULL)
"""

CLEAN_ALL_CHANNELS_SQL = rf"""
WITH invoice_lines_web AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({INGEST_TEXT_EXPORT_SQL})
)
SELECT 'shop' AS Channel, * FROM ({CLEAN_TRANSACTIONS_SQL})
UNION ALL
SELECT 'web' AS Channel, * FROM ({CLEAN_TRANSACTIONS_SQL.replace("FROM invoice_lines", "FROM invoice_lines_web")})
"""

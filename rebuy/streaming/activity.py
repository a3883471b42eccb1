"""Structured Streaming jobs over landed shop lines.

``start_clean_ingest`` cleans every landed line on its own (no state, no
watermark, so late lines are never dropped) and appends to a Parquet file
sink, whose commit log together with the checkpoint makes a restart resume
exactly where the last committed micro-batch ended.

``start_customer_activity`` keeps running per-customer totals. Counts, sums
and the latest purchase are an update-mode aggregation keyed by customer;
distinct purchase invoices come from a streaming de-duplication of
(customer, invoice) pairs, whose state is spread by the hash of both keys,
so one very active customer does not pile its invoices into one task.
Updated totals are written per micro-batch into a change log keyed by batch
id, so replaying a batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rebuy.operators.cleaning import clean_lines
from rebuy.operators.snapshots import is_purchase
from rebuy.schema import LANDED_SCHEMA


def landed_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw shop lines from a landing folder or a single landed file.

    A stream source names a folder or a pattern, so a single file is read
    through a pattern on its own name. Files are taken oldest first, which
    is their load order.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source))


def stream_path(spark: SparkSession, source: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(conf)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return source + "*"
    return source


def start_on_trigger(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    """Start a stream that ends once it has caught up, or looks for new files every minute."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path) if path else writer.start()


def start_clean_ingest(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean landed lines continuously into the clean table at ``out_path``."""
    clean = clean_lines(landed_lines(spark, source, max_files_per_trigger))
    writer = clean.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start_on_trigger(writer, available_now, out_path)


def change_log_writer(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    return write


def start_customer_activity(
    spark: SparkSession,
    source: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the two streaming queries that keep customer activity current."""
    clean = clean_lines(landed_lines(spark, source, max_files_per_trigger))
    purchase = is_purchase(F.col("Quantity"), F.col("Is_Return"))
    totals = clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("TotalSpend").alias("Net_Spend"),
        F.max(F.when(purchase, F.col("InvoiceDate"))).alias("Last_Purchase"),
    )
    invoices = clean.where(purchase).select("CustomerID", "InvoiceNo").dropDuplicates(["CustomerID", "InvoiceNo"])

    q_totals = start_on_trigger(
        totals.writeStream.outputMode("update")
        .foreachBatch(change_log_writer(f"{state_dir}/totals_log"))
        .option("checkpointLocation", f"{state_dir}/checkpoints/totals"),
        available_now,
    )
    q_invoices = start_on_trigger(
        invoices.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{state_dir}/checkpoints/invoices"),
        available_now,
        f"{state_dir}/purchase_invoices",
    )
    return [q_totals, q_invoices]


def customer_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running table: the latest totals of each customer."""
    log = spark.read.parquet(f"{state_dir}/totals_log")
    latest = log.groupBy("CustomerID").agg(
        F.max(F.struct("batch", "Lines", "Net_Spend", "Last_Purchase")).alias("t")
    )
    invoices = (
        spark.read.parquet(f"{state_dir}/purchase_invoices")
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("Purchase_Invoices"))
    )
    return latest.join(invoices, "CustomerID", "left").select(
        "CustomerID",
        F.col("t.Lines").cast("bigint").alias("Lines"),
        F.coalesce(F.col("Purchase_Invoices"), F.lit(0)).cast("bigint").alias("Purchase_Invoices"),
        F.col("t.Net_Spend").cast("decimal(38,4)").alias("Net_Spend"),
        F.col("t.Last_Purchase").alias("Last_Purchase"),
    )


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def customer_activity_batch(clean: DataFrame) -> DataFrame:
    """The same totals computed in one batch over clean lines."""
    purchase = is_purchase(F.col("Quantity"), F.col("Is_Return"))
    per_invoice = clean.groupBy("CustomerID", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("TotalSpend").alias("spend"),
        F.bool_or(purchase).alias("bought"),
        F.max(F.when(purchase, F.col("InvoiceDate"))).alias("last"),
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.sum("n").cast("bigint").alias("Lines"),
        F.count_if("bought").cast("bigint").alias("Purchase_Invoices"),
        F.sum("spend").cast("decimal(38,4)").alias("Net_Spend"),
        F.max("last").alias("Last_Purchase"),
    )

"""Incremental jobs: keep derived tables current while source rows stream in.

Each job reads a raw table as a Structured Streaming file source (new
Parquet files are new rows), and upserts every micro-batch through
``foreachBatch`` into a :class:`~bizlens.streaming.batches.BatchTable`.
Progress lives in the stream's checkpoint folder, so a restarted job resumes
after the last committed batch; a batch handed over again after a failure
recomputes the same rows from the batches before it, so nothing counts twice.

Every job's final table equals the corresponding batch job over the whole
source table, however late or repeated the rows arrive:

- current plan per customer (an associative max over each customer's steps);
- monthly closing balances (per-month sums, balances recomputed for the
  customers a batch touches);
- hourly event counts (events deduplicated against an input log);
- the visit table (affected visits recomputed from an input log);
- cleaned order lines (affected orders renumbered from their stored lines).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.plans import banking, clickstream, delivery, subscriptions
from bizlens.session import work_root
from bizlens.sources import SCHEMAS, read_stream
from bizlens.sources.tables import FILES_PER_BATCH
from bizlens.streaming.batches import BatchTable


def stream_source(data_dir: str, table: str) -> str:
    """Path that a file stream source watches for table ``table`` of ``data_dir``.

    A table is a Parquet file or a folder of Parquet files; the pattern
    matches either, and new files appearing in a folder become new batches.
    """
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def new_stream_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's output table and progress checkpoint."""
    return f"{work_root(spark)}/bizlens/streams/{job}/{uuid.uuid4().hex}"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "1 minute").start()


# --- current plan per customer ---------------------------------------------------------

PLAN_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                            T.StructField("plan_id", T.IntegerType()),
                            T.StructField("plan_name", T.StringType()),
                            T.StructField("since", T.DateType())])


def current_plan_handler(spark: SparkSession, table: BatchTable):
    """foreachBatch handler merging plan-change rows into the current-plan table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, ["customer_id"])
        latest = (batch.where(F.col("plan_id").isNotNull()).groupBy("customer_id")
                  .agg(F.max(F.struct("start_date", "plan_id")).alias("new"))).persist()
        old = table.current(["customer_id"], before=batch_id,
                            only=latest.select("customer_id")).select(
            "customer_id", F.struct(F.col("since").alias("start_date"), "plan_id").alias("old"))
        merged = (latest.join(old, "customer_id", "left")
                  .select("customer_id", F.greatest("new", "old").alias("last"))
                  .select("customer_id", F.col("last.plan_id").alias("plan_id"),
                          F.col("last.start_date").alias("since")))
        table.append(subscriptions.with_plans(spark, merged), batch_id)
        latest.unpersist()
    return handle


def run_current_plan_upsert(spark: SparkSession, source: str, location: str,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream plan changes from ``source`` into the current-plan table under ``location``.

    Returns the current table: customer_id, plan_id, plan_name, since.
    """
    table = BatchTable(spark, f"{location}/table", PLAN_SCHEMA, bucket_by="customer_id")
    stream = read_stream(spark, source, "subscriptions", max_files_per_trigger)
    _run(stream, current_plan_handler(spark, table), f"{location}/checkpoint")
    return table.current(["customer_id"]).select("customer_id", "plan_id", "plan_name", "since")


def current_plan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan each customer holds now, maintained from the plan-change log read as a stream.

    A late row with an earlier date never replaces a later step; a repeated
    row changes nothing.
    Columns: customer_id bigint, plan_id int, plan_name string, since date.
    """
    return run_current_plan_upsert(spark, stream_source(data_dir, "subscriptions"),
                                   new_stream_location(spark, "current_plan_upsert"))


# --- monthly closing balances ----------------------------------------------------------

BALANCE_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                               T.StructField("month_start", T.DateType()),
                               T.StructField("net_flow", T.LongType()),
                               T.StructField("closing_balance", T.LongType())])


def closing_balance_handler(table: BatchTable):
    """foreachBatch handler adding a batch's signed amounts into monthly balances."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, ["customer_id", "month_start"])
        deltas = (batch.withColumn("txn_type", banking.normalized_type())
                  .select("customer_id", F.trunc("txn_date", "month").alias("month_start"),
                          banking.signed_amount().alias("signed"))
                  .where(F.col("signed").isNotNull())
                  .groupBy("customer_id", "month_start").agg(F.sum("signed").alias("net_flow"))
                  .persist())
        touched = deltas.select("customer_id").distinct()
        old = table.current(["customer_id", "month_start"], before=batch_id, only=touched).select(
            "customer_id", "month_start", "net_flow")
        flows = (old.unionByName(deltas).groupBy("customer_id", "month_start")
                 .agg(F.sum("net_flow").alias("net_flow")))
        table.append(banking.closing_balances(flows), batch_id)
        deltas.unpersist()
    return handle


def run_closing_balance_stream(spark: SparkSession, source: str, location: str,
                               max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream transactions from ``source`` into monthly balances under ``location``."""
    table = BatchTable(spark, f"{location}/table", BALANCE_SCHEMA, bucket_by="customer_id")
    stream = read_stream(spark, source, "customer_transactions", max_files_per_trigger)
    _run(stream, closing_balance_handler(table), f"{location}/checkpoint")
    return table.current(["customer_id", "month_start"]).select(
        "customer_id", "month_start", "net_flow", "closing_balance")


def streaming_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly closing balances kept current while transactions stream in, late rows included.

    A late row changes its month's net flow and the balance of that and every
    later month of the customer.
    Columns: customer_id bigint, month_start date, net_flow bigint, closing_balance bigint.
    """
    return run_closing_balance_stream(spark, stream_source(data_dir, "customer_transactions"),
                                      new_stream_location(spark, "streaming_closing_balance"))


# --- hourly event counts ----------------------------------------------------------------

EVENT_KEY_SCHEMA = T.StructType([T.StructField("visit_id", T.StringType()),
                                 T.StructField("sequence_number", T.IntegerType()),
                                 T.StructField("hour_start", T.TimestampNTZType()),
                                 T.StructField("event_type", T.IntegerType()),
                                 T.StructField("event_month", T.DateType())])
HOURLY_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampNTZType()),
                              T.StructField("event_type", T.IntegerType()),
                              T.StructField("events", T.LongType())])


def hourly_counts_handler(log: BatchTable, table: BatchTable):
    """foreachBatch handler counting events not seen before into hourly counts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.merge(batch_id)
        table.merge(batch_id, ["hour_start", "event_type"])
        keys = ["visit_id", "sequence_number"]
        rows = (batch.select("visit_id", "sequence_number",
                             F.date_trunc("hour", "event_time").cast("timestamp_ntz")
                             .alias("hour_start"), "event_type",
                             F.trunc(F.to_date("event_time"), "month").alias("event_month"))
                .dropDuplicates(keys))
        # A repeat is an identical copy, so it has the same event month.  The few
        # months of one micro-batch become a partition filter on the log, which
        # then reads only those month folders.
        rows = rows.withColumn("bucket", log.bucket_of("visit_id")).persist()
        months = [r.event_month for r in rows.select("event_month").distinct().collect()]
        seen = (log.rows(before=batch_id).where(F.col("event_month").isin(months))
                .select("event_month", "bucket", *keys))
        fresh = rows.join(seen, ["event_month", "bucket", *keys], "left_anti")
        counts = fresh.groupBy("hour_start", "event_type").agg(F.count(F.lit(1)).alias("events"))
        old = table.current(["hour_start", "event_type"], before=batch_id,
                            only=counts.select("hour_start", "event_type"))
        merged = (old.unionByName(counts).groupBy("hour_start", "event_type")
                  .agg(F.sum("events").alias("events")))
        log.append(rows.drop("bucket"), batch_id)
        table.append(merged, batch_id)
        rows.unpersist()
    return handle


def run_hourly_event_counts(spark: SparkSession, source: str, location: str,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream events from ``source`` into hourly counts per event type under ``location``."""
    log = BatchTable(spark, f"{location}/seen", EVENT_KEY_SCHEMA, bucket_by="visit_id",
                     buckets=8, partition_by=["event_month"])
    table = BatchTable(spark, f"{location}/table", HOURLY_SCHEMA)
    stream = read_stream(spark, source, "web_events", max_files_per_trigger)
    _run(stream, hourly_counts_handler(log, table), f"{location}/checkpoint")
    return table.current(["hour_start", "event_type"]).select("hour_start", "event_type", "events")


def hourly_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and type, counted continuously; repeated events count once.

    Columns: hour_start timestamp_ntz, event_type int, events bigint.
    """
    return run_hourly_event_counts(spark, stream_source(data_dir, "web_events"),
                                   new_stream_location(spark, "hourly_event_counts_stream"))


# --- visit table --------------------------------------------------------------------------

VISIT_SCHEMA = T.StructType([T.StructField("visit_id", T.StringType()),
                             T.StructField("user_id", T.LongType()),
                             T.StructField("cookie_id", T.StringType()),
                             T.StructField("visit_start", T.TimestampNTZType()),
                             T.StructField("page_views", T.LongType()),
                             T.StructField("cart_adds", T.LongType()),
                             T.StructField("purchase", T.BooleanType()),
                             T.StructField("campaign_name", T.StringType()),
                             T.StructField("impressions", T.LongType()),
                             T.StructField("clicks", T.LongType()),
                             T.StructField("cart_products", T.StringType())])


def visit_handler(log: BatchTable, table: BatchTable, pages: DataFrame, users: DataFrame,
                  campaigns: DataFrame):
    """foreachBatch handler recomputing the visits a batch touches from the event log."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.merge(batch_id)
        table.merge(batch_id, ["visit_id"])
        batch.persist()
        log.append(batch, batch_id)
        touched = batch.select("visit_id").distinct().withColumn("bucket",
                                                                 log.bucket_of("visit_id"))
        events = (log.rows(upto=batch_id).join(touched, ["bucket", "visit_id"], "left_semi")
                  .drop("bucket"))
        # A visit has one cookie, so the batch names all users that it can concern.
        known = users.join(batch.select("cookie_id").distinct(), "cookie_id", "left_semi")
        visits = clickstream.visit_rows(clickstream.dedupe_events(events), pages, known,
                                        campaigns)
        table.append(visits, batch_id)
        batch.unpersist()
    return handle


def run_visit_stream(spark: SparkSession, source: str, data_dir: str, location: str,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream events from ``source`` into the visit table under ``location``.

    The user, page and campaign tables are read as static tables from ``data_dir``.
    """
    log = BatchTable(spark, f"{location}/events", SCHEMAS["web_events"], bucket_by="visit_id")
    table = BatchTable(spark, f"{location}/table", VISIT_SCHEMA, bucket_by="visit_id")
    handler = visit_handler(log, table, clickstream.pages(spark, data_dir),
                            clickstream.users(spark, data_dir),
                            clickstream.campaigns(spark, data_dir))
    stream = read_stream(spark, source, "web_events", max_files_per_trigger)
    _run(stream, handler, f"{location}/checkpoint")
    return table.current(["visit_id"]).select(*clickstream.VISIT_COLUMNS)


def streaming_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit table maintained while events stream in, late and repeated events included.

    Columns: visit_id string, user_id bigint, cookie_id string, visit_start timestamp_ntz,
    page_views bigint, cart_adds bigint, purchase boolean, campaign_name string,
    impressions bigint, clicks bigint, cart_products string.
    """
    return run_visit_stream(spark, stream_source(data_dir, "web_events"), data_dir,
                            new_stream_location(spark, "streaming_visit_summary"))


# --- cleaned order lines -------------------------------------------------------------------

LINES_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                             T.StructField("line_no", T.IntegerType()),
                             T.StructField("customer_id", T.LongType()),
                             T.StructField("pizza_id", T.IntegerType()),
                             T.StructField("exclusions", T.ArrayType(T.IntegerType())),
                             T.StructField("extras", T.ArrayType(T.IntegerType())),
                             T.StructField("order_time", T.TimestampNTZType())])


def order_lines_handler(table: BatchTable):
    """foreachBatch handler merging new raw lines into their orders and renumbering them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, ["order_id"])
        fresh = delivery.parse_lines(batch).persist()
        touched = fresh.select("order_id").distinct()
        old = table.current(["order_id"], before=batch_id, only=touched).drop("line_no")
        table.append(delivery.number_lines(old.unionByName(fresh)), batch_id)
        fresh.unpersist()
    return handle


def run_incremental_order_lines(spark: SparkSession, source: str, location: str,
                                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream raw order lines from ``source`` into the cleaned lines table under ``location``."""
    table = BatchTable(spark, f"{location}/table", LINES_SCHEMA, bucket_by="order_id")
    stream = read_stream(spark, source, "customer_orders", max_files_per_trigger)
    _run(stream, order_lines_handler(table), f"{location}/checkpoint")
    return table.current(["order_id"]).select(*delivery.LINE_COLUMNS)


def incremental_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order-lines table kept current as raw lines arrive.

    Lines of one order may arrive in different batches; numbering depends only
    on the order's final lines, so the result equals the batch cleaning.
    Columns: order_id bigint, line_no int, customer_id bigint, pizza_id int,
    exclusions array<int>, extras array<int>, order_time timestamp_ntz.
    """
    return run_incremental_order_lines(spark, stream_source(data_dir, "customer_orders"),
                                       new_stream_location(spark, "incremental_order_lines"))

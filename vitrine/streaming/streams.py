"""Streaming jobs over the purchase-history, checkout-event and purchase feeds.

Each job reads its feed with ``spark.readStream`` (files in arrival order) and
keeps its progress in a checkpoint folder.

* The counting jobs (events per hour, GMV per release day, shared-transaction
  alerts) and the device events de-duplicate and aggregate with Spark's stateful
  operators, so their state lives in the checkpoint too. A batch writes only the
  totals of keys it holds, and never reads the stored table back;
  :func:`latest_rows` reads each key's newest row.
* The purchase state and the event ingest merge every batch into a maintained
  table (see :mod:`vitrine.plans.tables`) with idempotent writes.

A late row counts however late it is. There is therefore no watermark, and the
state keeps one small entry per distinct event, purchase or buyer seen: run the
jobs with the RocksDB state store (:func:`vitrine.session.build_session` sets
it), which keeps state on disk rather than in executor memory.

Every job returns the started ``StreamingQuery``. Pass ``available_now=True`` to
process what is present and stop, and ``files_per_batch`` to bound each batch,
for example when a first run meets a long backlog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import first_of, in_window, ts
from vitrine.operators.engagement import device_or_others
from vitrine.operators.history import latest_versions
from vitrine.operators.revenue import with_gmv, with_subscription
from vitrine.plans.lineage import checkpointed
from vitrine.plans.tables import (
    append_new_rows,
    id_ranges,
    is_directory,
    merge_by_key,
    path_exists,
)
from vitrine.sources import SCHEMAS, load_table, table_path


def read_feed(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None,
              schema: str | None = None) -> DataFrame:
    """The table ``name`` under ``tables_dir`` as a stream of its files, with the declared schema or the one given.

    A table stored as a directory streams its files; a table stored as a single
    file streams that file alone.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def purchase_state_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                          available_now: bool = True, ids_per_bucket: int = 1_000_000,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the current state of every purchase from the purchase-history feed.

    Each micro-batch is merged by purchase id under the current-state rule; a
    late version with a greater update time still wins. The table is
    partitioned by purchase-id range, so a batch of updates to recent purchases
    rewrites only the newest ranges.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        merge_by_key(batch, output, ["purchase_id"], latest_versions, bucket=id_ranges("purchase_id", ids_per_bucket))

    feed = read_feed(spark, tables_dir, "purchase_history", files_per_batch).select(
        "purchase_id", "transaction_code", "buyer_id", "status", "ordered_at", "released_at", "updated_at")
    return _start(feed, checkpoint, handle, available_now, "purchase_state")


def events_dedup_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append each checkout event once to an events table partitioned by occurrence date.

    Redelivered copies share the event id and occurrence time, so the stored-key
    lookup only reads the days present in the batch.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(batch.withColumn("occurred_date", F.to_date("occurred_at")), output, ["event_id"],
                        "occurred_date")

    return _start(read_feed(spark, tables_dir, "customer_events", files_per_batch), checkpoint, handle, available_now,
                  "events_dedup")


def _start_totals(totals: DataFrame, output: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    """Append the totals that each batch changed to ``output``, stamped with the batch's number.

    Batches are numbered in the checkpoint, so their order survives restarts on other machines. A batch replayed
    after a failure appends the same totals again, which readers of the newest row don't notice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    writer = totals.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.foreachBatch(handle).trigger(**trigger).start()


def latest_rows(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table of totals written by one of the counting jobs."""
    rows = spark.read.parquet(path)
    payload = [c for c in rows.columns if c not in key and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *payload)).alias("_row")
    return rows.groupBy(*key).agg(newest).select(*key, *[f"_row.{c}" for c in payload])


def _hour_start(col: str) -> F.Column:
    """The hour a zone-less timestamp falls in, read from its text form so that no session time zone matters."""
    return F.concat(F.substring(F.col(col).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def purchase_events_per_hour_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                                    available_now: bool = True, cfg: StudyConfig = DEFAULT,
                                    files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain distinct purchase events and transactions per hour and device.

    Every event becomes two items of its hour and device, its event id and its
    transaction. Repeated items are dropped, so counting the items of each kind
    gives both distinct counts within one query. Read the totals with
    ``latest_rows(spark, output, ["hour_start", "device"])``.
    """
    events = read_feed(spark, tables_dir, "customer_events", files_per_batch).where(
        F.col("event_type_id") == cfg.purchase_event_type)
    items = events.select(
        _hour_start("occurred_at").alias("hour_start"), device_or_others().alias("device"),
        F.explode(F.array(
            F.struct(F.lit("event").alias("kind"), F.col("event_id").cast("string").alias("id")),
            F.struct(F.lit("transaction").alias("kind"), F.col("transaction_code").alias("id")),
        )).alias("item"),
    ).select("hour_start", "device", "item.kind", "item.id").where(F.col("id").isNotNull())
    totals = items.dropDuplicates(["hour_start", "device", "kind", "id"]).groupBy("hour_start", "device").agg(
        F.count(F.when(F.col("kind") == "event", True)).alias("events"),
        F.count(F.when(F.col("kind") == "transaction", True)).alias("transactions"))
    return _start_totals(totals, output, checkpoint, available_now, "purchase_events_per_hour")


def gmv_by_release_day_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                              available_now: bool = True, cfg: StudyConfig = DEFAULT,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain purchases, BRL GMV and unpriced purchases per release day from the purchase feed.

    Each released purchase counts once and is priced with the fixed exchange-rate
    table. Read the totals with ``latest_rows(spark, output, ["release_date"])``.
    """
    released = read_feed(spark, tables_dir, "purchases", files_per_batch).where(F.col("released_at").isNotNull()).select(
        "purchase_id", "release_date", "currency", "total_value", "base_value", "costs")
    priced = with_gmv(released.dropDuplicates(["purchase_id"]), load_table(spark, tables_dir, "exchange_rates"), cfg)
    totals = priced.groupBy("release_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("gmv_value_brl").cast("decimal(38,8)").alias("gmv_brl"),
        F.count(F.when(F.col("gmv_value_brl").isNull(), True)).alias("unpriced"),
    )
    return _start_totals(totals, output, checkpoint, available_now, "gmv_by_release_day")


def shared_transaction_alerts_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                                     available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain alerts for transactions attached to two or more distinct buyers in purchase history.

    The state keeps each buyer of a transaction once, and per transaction their
    number and the earliest update time. Only buyers are de-duplicated: a time
    that comes again doesn't change the earliest one. A row with a NULL buyer
    counts toward the first sighting but not toward the buyers. A batch writes
    the alerts of all transactions it holds. Read the alerts with
    ``latest_rows(spark, output, ["purchase_transaction"])``.
    """
    history = read_feed(spark, tables_dir, "purchase_history", files_per_batch).withColumnRenamed(
        "transaction_code", "purchase_transaction")
    buyers = history.where(F.col("buyer_id").isNotNull()).select("purchase_transaction", "buyer_id").dropDuplicates(
        ["purchase_transaction", "buyer_id"])
    sightings = history.select("purchase_transaction", F.col("updated_at").alias("seen_at"))
    alerts = buyers.unionByName(sightings, allowMissingColumns=True).groupBy("purchase_transaction").agg(
        F.count("buyer_id").alias("buyer_count"), F.min("seen_at").alias("first_seen_at"),
    ).where(F.col("buyer_count") >= 2)
    return _start_totals(alerts, output, checkpoint, available_now, "shared_transaction_alerts")


def purchase_device_events_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                                  available_now: bool = True, cfg: StudyConfig = DEFAULT,
                                  files_per_batch: int | None = None) -> StreamingQuery:
    """Append each distinct (event time, transaction, device) row of in-window purchase transactions once.

    The in-window transactions of the fixed purchase table are computed and
    stored when the stream starts, so a batch only joins with them. Rows go to a
    Parquet table through Spark's own file sink, which commits each batch once.
    """
    tx = checkpointed(load_table(spark, tables_dir, "purchases").where(in_window(cfg)).select(
        F.col("transaction_code").alias("_tx")).distinct())
    start, end = cfg.event_range
    rows = read_feed(spark, tables_dir, "customer_events", files_per_batch).where(
        (F.col("event_type_id") == cfg.purchase_event_type)
        & (F.col("occurred_at") >= ts(start)) & (F.col("occurred_at") <= ts(end))
    ).join(tx, F.col("transaction_code") == F.col("_tx"), "left_semi").select(
        F.col("occurred_at").alias("origin_datetime"), F.col("transaction_code").alias("purchase_transaction"),
        F.col("device_name").alias("device")).dropDuplicates()
    writer = rows.writeStream.queryName("purchase_device_events").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.format("parquet").option("path", output).trigger(**trigger).start()


TRACKED = ["purchase_id", "purchase_transaction", "event_id", "tracked_at", "device"]


def purchase_tracking_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str, available_now: bool = True,
                             seconds: int = 900, cfg: StudyConfig = DEFAULT, files_per_batch: int | None = None) -> StreamingQuery:
    """Match purchases with the purchase events of their transaction at most ``seconds`` before or after the order.

    Both feeds are joined as they arrive, whichever is ahead. Every purchase is
    written once by itself and once per matching event; read each one's best row
    so far with :func:`tracked_purchases`.
    """
    sold = read_feed(spark, tables_dir, "purchases", files_per_batch).where(F.col("ordered_at").isNotNull()).select(
        "purchase_id", F.col("transaction_code").alias("purchase_transaction"), "ordered_at").dropDuplicates(["purchase_id"])
    tracked = read_feed(spark, tables_dir, "customer_events", files_per_batch).where(
        (F.col("event_type_id") == cfg.purchase_event_type) & F.col("transaction_code").isNotNull()).select(
        "event_id", "transaction_code", F.col("occurred_at").alias("tracked_at"), F.col("device_name").alias("device"),
    ).dropDuplicates(["event_id"])
    reach = F.make_dt_interval(secs=F.lit(seconds))
    near = F.col("tracked_at").between(F.col("ordered_at") - reach, F.col("ordered_at") + reach)
    matches = sold.join(tracked, (F.col("purchase_transaction") == F.col("transaction_code")) & near).select(*TRACKED)
    alone = sold.select("purchase_id", "purchase_transaction", F.lit(None).cast("bigint").alias("event_id"),
                        F.lit(None).cast("timestamp_ntz").alias("tracked_at"), F.lit(None).cast("string").alias("device"))
    writer = alone.unionByName(matches).writeStream.queryName("purchase_tracking").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.format("parquet").option("path", output).trigger(**trigger).start()


def tracked_purchases(spark: SparkSession, output: str) -> DataFrame:
    """Each purchase written by :func:`purchase_tracking_stream` with its earliest event, or none if tracking missed it."""
    best = first_of([("tracked_at", "asc_nulls_last"), ("event_id", "asc_nulls_last")], TRACKED[1:])
    return spark.read.parquet(output).groupBy("purchase_id").agg(best.alias("best")).select(
        "purchase_id", *[f"best.{c}" for c in TRACKED[1:]])


def missed_payments_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str, available_now: bool = True,
                           cfg: StudyConfig = DEFAULT, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the payment dates of every subscription from the purchase feed.

    Late purchases add their own date. The state holds each date once, so it is
    bounded by the calendar for a subscription of any size. The dates of all
    purchases, kept under no subscription, tell how far the feed has come. Read
    the alerts with :func:`missed_payments`.
    """
    items, subscriptions = (load_table(spark, tables_dir, n) for n in ("product_items", "subscriptions"))
    billed = with_subscription(items.select("item_id", "item_bucket", "subscription_id", "subscription_bucket"), subscriptions,
                               cfg).where("subscription_id IS NOT NULL").select("item_id", "item_bucket", "subscription_id")
    paid = read_feed(spark, tables_dir, "purchases", files_per_batch).where(F.col("released_at").isNotNull()).select(
        "item_id", "item_bucket", F.to_date("released_at").alias("paid_date"))
    dates = paid.join(billed, ["item_id", "item_bucket"], "left").select("paid_date", F.explode(F.array_distinct(
        F.array("subscription_id", F.lit(None).cast("bigint")))).alias("subscription_id"))
    totals = dates.groupBy("subscription_id").agg(F.collect_set("paid_date").alias("paid_dates"))
    return _start_totals(totals, output, checkpoint, available_now, "missed_payments")


def missed_payments(spark: SparkSession, output: str, subscriptions: DataFrame) -> DataFrame:
    """Payments that were not followed by another within the billing period, as of the latest purchase seen.

    One row per subscription and payment date whose next payment is overdue:
    when it was due, and when the subscription was paid again, if ever. A
    subscription cancelled by the due date owes nothing.
    """
    dates = latest_rows(spark, output, ["subscription_id"])
    latest = dates.where("subscription_id IS NULL").agg(F.max(F.array_max("paid_dates"))).first()[0]
    paid = dates.join(subscriptions.select("subscription_id", "billing_period", "cancelled_at").where("billing_period > 0"),
                      "subscription_id").withColumn("paid_dates", F.array_sort("paid_dates"))
    following = F.arrays_zip(F.col("paid_dates").alias("paid_date"),
                             F.slice("paid_dates", F.lit(2), F.size("paid_dates")).alias("paid_again_date"))
    due = F.date_add("paid_date", F.col("billing_period"))
    return paid.select("subscription_id", "billing_period", "cancelled_at", F.inline(following)).withColumn("due_date", due).where(
        (F.col("paid_again_date").isNull() | (F.col("paid_again_date") > F.col("due_date")))
        & (F.col("due_date") < F.lit(latest))
        & (F.col("cancelled_at").isNull() | (F.to_date("cancelled_at") > F.col("due_date")))
    ).select("subscription_id", "paid_date", "due_date", "paid_again_date")


def read_output(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The maintained table at ``path`` with ``columns``; empty with no files yet is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path).select(*columns)


__all__ = [
    "read_feed", "purchase_state_stream", "events_dedup_stream", "purchase_events_per_hour_stream",
    "gmv_by_release_day_stream", "shared_transaction_alerts_stream", "purchase_device_events_stream", "latest_rows",
    "purchase_tracking_stream", "tracked_purchases", "missed_payments_stream", "missed_payments", "read_output",
]

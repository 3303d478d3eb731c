"""Checkout events and course-area engagement of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import month_key, timestamp_text, ts
from vitrine.operators.purchases import distinct_purchases, purchase_window


def window_transactions(purchases: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct transaction codes of in-window purchases (buyers not filtered)."""
    return purchase_window(purchases, cfg).select(F.col("transaction_code").alias("_tx")).distinct()


def purchase_events(events: DataFrame, cfg: StudyConfig = DEFAULT, occurred: tuple[str, str] | None = None) -> DataFrame:
    """Purchase-type checkout events, optionally within an inclusive occurrence range."""
    out = events.where(F.col("event_type_id") == cfg.purchase_event_type)
    if occurred is not None:
        out = out.where((F.col("occurred_at") >= ts(occurred[0])) & (F.col("occurred_at") <= ts(occurred[1])))
    return out


def purchase_device_events(events: DataFrame, purchases: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (event time, transaction, device) of purchase events of in-window transactions."""
    ev = purchase_events(events, cfg, cfg.event_range)
    return ev.join(window_transactions(purchases, cfg), F.col("transaction_code") == F.col("_tx"), "left_semi").select(
        F.col("occurred_at").alias("origin_datetime"),
        F.col("transaction_code").alias("purchase_transaction"),
        F.col("device_name").alias("device"),
    ).distinct()


def purchase_devices(events: DataFrame, purchases: DataFrame, cfg: StudyConfig = DEFAULT,
                     occurred: tuple[str, str] | None = None) -> DataFrame:
    """Distinct (transaction, device) of purchase events of in-window transactions within one event-date slice."""
    ev = purchase_events(events, cfg, occurred or cfg.device_slice)
    return ev.join(window_transactions(purchases, cfg), F.col("transaction_code") == F.col("_tx"), "left_semi").select(
        F.col("transaction_code").alias("purchase_transaction"), F.col("device_name").alias("device")
    ).distinct()


def device_or_others(col: str = "device_name") -> F.Column:
    return F.coalesce(F.col(col), F.lit("Others"))


def purchase_device_origin(purchases: DataFrame, events: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Devices of origin of each purchase via its transaction's purchase events, ``Others`` when unknown.

    Events are reduced to distinct (transaction, device) before the join, so
    repeated events never multiply purchase rows.
    """
    devices = purchase_events(events, cfg).select(
        F.col("transaction_code").alias("_tx"), device_or_others().alias("device_origin")
    ).distinct()
    base = distinct_purchases(purchases.select("purchase_id", "transaction_code"))
    return base.join(devices, F.col("transaction_code") == F.col("_tx"), "inner").select(
        "purchase_id", "device_origin"
    ).distinct()


SESSION_GAP = 1800  # seconds


def checkout_sessions(events: DataFrame, gap: int = SESSION_GAP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Checkout events of each transaction grouped into sessions: more than ``gap`` seconds of quiet start a new one.

    Events within one ``gap``-long slot of the clock are always in one session.
    They are summed per transaction and slot first, so a transaction with very
    many events sends one row per slot and task into the shuffle. Device ids name
    kinds of devices, so their sets stay small.
    """
    slot = F.floor(F.timestamp_diff("MICROSECOND", ts("1970-01-01 00:00:00"), F.col("occurred_at")) / (gap * 1_000_000))
    slots = events.where(F.col("transaction_code").isNotNull()).select(
        "event_id", "transaction_code", "occurred_at", "device_id", "event_type_id").dropDuplicates(["event_id"]).groupBy(
        "transaction_code", slot.alias("slot")).agg(
        F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.collect_set("device_id").alias("devices"), F.max(F.col("event_type_id") == cfg.purchase_event_type).alias("bought"))
    order = Window.partitionBy("transaction_code").orderBy("slot")
    quiet = F.timestamp_diff("MICROSECOND", F.lag("last").over(order), F.col("first"))
    return slots.withColumn("starts", F.when(quiet > gap * 1_000_000, 1).otherwise(0)).withColumn(
        "session", F.sum("starts").over(order)).groupBy("transaction_code", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("devices")))).cast("bigint").alias("devices"),
        F.coalesce(F.max("bought"), F.lit(False)).alias("has_purchase"),
    ).select(F.col("transaction_code").alias("purchase_transaction"), "session_start", "session_end", "events", "devices",
             "has_purchase")


def device_share_by_month(events: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per month and device, distinct transactions with a purchase event and their share of the month."""
    base = purchase_events(events, cfg).where(F.col("transaction_code").isNotNull()).select(
        month_key("occurred_at").alias("event_month"), device_or_others().alias("device"), "transaction_code"
    ).distinct()
    per_device = base.groupBy("event_month", "device").agg(F.count(F.lit(1)).alias("transactions"))
    per_month = (
        base.select("event_month", "transaction_code").distinct()
        .groupBy("event_month").agg(F.count(F.lit(1)).alias("_month_tx"))
    )
    return per_device.join(per_month, "event_month").select(
        "event_month", "device", "transactions", (F.col("transactions") / F.col("_month_tx")).alias("share")
    )


def event_arrival_delay_by_day(events: DataFrame) -> DataFrame:
    """Per arrival day: events, events arriving over an hour late, and the largest delay in whole seconds."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("received_at"))
    base = events.select("event_id", "occurred_at", "received_at").dropDuplicates(["event_id"])
    return base.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay_us > 3600 * 1_000_000, True)).alias("late_events"),
        F.max(F.timestamp_diff("SECOND", F.col("occurred_at"), F.col("received_at"))).alias("max_delay_seconds"),
    )


def course_progress(enrollments: DataFrame, user_id: int | None = None, product_id: int | None = None) -> DataFrame:
    """Course progress of linked buyers and products, optionally for one buyer or product."""
    base = enrollments.where(F.col("buyer_id").isNotNull() & F.col("product_id").isNotNull())
    if user_id is not None:
        base = base.where(F.col("buyer_id") == user_id)
    if product_id is not None:
        base = base.where(F.col("product_id") == product_id)
    return base.select(
        F.col("buyer_id").alias("user_buyer_id"),
        "product_id",
        F.coalesce(F.col("is_complete"), F.lit(False)).alias("is_course_complete"),
        timestamp_text("completed_at").alias("completion_course_date"),
        timestamp_text("joined_at").alias("join_course_date"),
        F.col("status").alias("membership_status"),
        timestamp_text("last_access_at").alias("last_access"),
    ).distinct()


def course_completion_by_product(enrollments: DataFrame) -> DataFrame:
    """Members and completers per product, aggregated per (product, buyer) first, then per product."""
    per_member = enrollments.where(F.col("buyer_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "product_id", "buyer_id"
    ).agg(F.max(F.coalesce(F.col("is_complete"), F.lit(False)).cast("int")).alias("_done"))
    return per_member.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("_done").cast("bigint").alias("completed")
    ).withColumn("completion_rate", F.col("completed") / F.col("members"))

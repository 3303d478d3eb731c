"""Producer segments from monthly segmentation snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import month_key


def with_segment_at_order(df: DataFrame, history: DataFrame, cfg: StudyConfig = DEFAULT,
                          name: str = "segment") -> DataFrame:
    """Add the producer's segment in the purchase's order month (exact month, no carry-forward).

    ``df`` needs ``producer_id``, ``producer_bucket`` and ``order_date``.
    Snapshots before the configured first month are ignored; several matching
    snapshots give several rows.
    """
    snap = history.where(F.col("month_key") >= cfg.segment_since_month).select(
        F.col("user_id").alias("_suid"), F.col("user_bucket").alias("_subk"), F.col("month_key").alias("_smonth"),
        F.col("segment").alias(name),
    )
    cond = (
        (F.col("producer_id") == F.col("_suid"))
        & (F.col("producer_bucket") == F.col("_subk"))
        & (month_key("order_date") == F.col("_smonth"))
    )
    return df.join(snap, cond, "left").drop("_suid", "_subk", "_smonth")


def with_segment_current(df: DataFrame, history: DataFrame, name: str = "segmentation_final_name") -> DataFrame:
    """Add the producer's segment from the active snapshot of any month; two active snapshots give two rows."""
    snap = history.where(F.col("is_active") == 1).select(
        F.col("user_id").alias("_auid"), F.col("user_bucket").alias("_aubk"), F.col("segment").alias(name)
    )
    cond = (F.col("producer_id") == F.col("_auid")) & (F.col("producer_bucket") == F.col("_aubk"))
    return df.join(snap, cond, "left").drop("_auid", "_aubk")


def segment_current(products: DataFrame, history: DataFrame) -> DataFrame:
    """Each product's producer segment from the active snapshot."""
    base = products.select("product_id", "producer_id", "producer_bucket")
    return with_segment_current(base, history).select("product_id", "producer_id", "segmentation_final_name")


def segment_transitions(history: DataFrame) -> DataFrame:
    """Count producers moving from one segment to another between consecutive calendar months.

    A pair is any snapshot of a producer together with any snapshot of the same
    producer in the next calendar month. Snapshots are first counted per
    (producer, month, segment); joining each month's counts to the next month's
    and summing the products counts every pair without forming them, and the
    join key carries the month, so a producer with many snapshots is spread over
    its months.
    """
    month_start = F.to_date(F.concat(F.col("month_key"), F.lit("-01")))
    counts = history.groupBy("user_id", month_start.alias("_start"), "segment").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(F.col("user_id").alias("_u"), F.add_months("_start", 1).alias("_next"),
                           F.col("segment").alias("from_segment"), F.col("_n").alias("_na"))
    after = counts.select("user_id", "_start", F.col("segment").alias("to_segment"), F.col("_n").alias("_nb"))
    pairs = before.join(after, (F.col("_u") == F.col("user_id")) & (F.col("_next") == F.col("_start")), "inner")
    return pairs.groupBy("from_segment", "to_segment").agg(
        F.sum(F.col("_na") * F.col("_nb")).cast("bigint").alias("producers"))

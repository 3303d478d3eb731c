"""Jobs that maintain stored tables: validated ingest of purchases and subscriptions, merged purchase
state and incremental refresh of the purchase feature table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import in_window, month_key, ts
from vitrine.operators.history import STATE_COLUMNS, latest_versions
from vitrine.plans.features import purchase_features
from vitrine.plans.tables import id_ranges, merge_by_key, path_exists, publish_version, published, refresh_partitions
from vitrine.sources import SCHEMAS, check_schema, load_renamed, load_table, renamed_schema, table_path

INGEST_COLUMNS = ["purchase_id", "buyer_id", "item_id", "transaction_code", "ordered_at", "released_at", "status",
                  "base_value", "total_value", "currency"]


def ingest_purchases(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Publish a clean purchase table from delivered purchase files.

    Every file's stored schema is checked first; one that does not conform fails
    the job. Redelivered copies collapse to one row. Rows that cannot be placed
    (NULL purchase id, buyer or order time) are quarantined with a reason, the
    rest accepted. One pass writes both tables, each partitioned by order month,
    and publishes them together in place of the previous result.
    Returns the accepted table; :func:`read_ingested` reads either.
    """
    check_schema(spark, table_path(tables_dir, "purchases"), SCHEMAS["purchases"])
    reason = (
        F.when(F.col("purchase_id").isNull(), "missing purchase_id")
        .when(F.col("buyer_id").isNull(), "missing buyer_id")
        .when(F.col("ordered_at").isNull(), "missing ordered_at")
    )
    rows = load_table(spark, tables_dir, "purchases").distinct().withColumn("quarantine_reason", reason)
    rows = rows.withColumn("part", F.when(F.col("quarantine_reason").isNull(), "accepted").otherwise("quarantine"))
    rows = rows.withColumn("order_month", F.coalesce(month_key("ordered_at"), month_key("order_date"), F.lit("unknown")))
    publish_version(rows, output_dir, ["part", "order_month"])
    return read_ingested(spark, output_dir).select(*INGEST_COLUMNS)


def read_ingested(spark: SparkSession, output_dir: str, part: str = "accepted") -> DataFrame:
    """The ``accepted`` or ``quarantine`` part of the purchases last published at ``output_dir``."""
    added = [T.StructField(c, T.StringType()) for c in ("quarantine_reason", "part", "order_month")]
    rows = published(spark, output_dir, T.StructType([*SCHEMAS["purchases"].fields, *added]))
    return rows.where(F.col("part") == part).drop("part")


def ingest_subscriptions(spark: SparkSession, source: str, output_dir: str, renames: Mapping[str, str]) -> DataFrame:
    """Publish the subscription table from files that carry other column names.

    ``renames`` maps the files' column names to the declared ones; other columns
    are ignored. A file that lacks a mapped column or stores it in another type
    fails the job before anything is published. Values stay as they are, and
    redelivered copies collapse to one row. The result replaces the previous one.
    """
    check_schema(spark, source, renamed_schema("subscriptions", renames))
    rows = load_renamed(spark, source, "subscriptions", renames).distinct()
    publish_version(rows, output_dir)
    return published(spark, output_dir, rows.schema)


def merge_purchase_versions(batch: DataFrame, target: str, ids_per_bucket: int = 1_000_000) -> None:
    """Merge a batch of purchase versions into the current-state table at ``target``.

    A stored version is replaced only by one that wins under the current-state
    rule, so batches may arrive in any order and a replayed batch changes
    nothing. The table is partitioned by purchase-id range (about one
    well-sized file of state per million ids); only the ranges the batch
    touches are rewritten.
    """
    merge_by_key(batch.select(*STATE_COLUMNS), target, ["purchase_id"], latest_versions,
                 bucket=id_ranges("purchase_id", ids_per_bucket))


def read_current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table that :func:`merge_purchase_versions` maintains."""
    return spark.read.parquet(target).select(*STATE_COLUMNS)


def add_purchase_versions(batch: DataFrame, target: str, batch_id: str) -> None:
    """Add one delivered batch of purchase versions to the state kept as one part per batch at ``target``.

    For many small deliveries: the cost follows the batch alone, as nothing
    stored is read or rewritten. A batch that is already complete is left as it
    is, so a replay changes nothing. :func:`read_added_state` picks each
    purchase's winning version; :func:`merge_purchase_versions` folds the parts
    into a table by id range when there are many.
    """
    part = f"{target}/batch={batch_id}"
    if not path_exists(batch.sparkSession, f"{part}/_SUCCESS"):
        batch.select(*STATE_COLUMNS).write.mode("overwrite").parquet(part)


def read_added_state(spark: SparkSession, target: str) -> DataFrame:
    """One row per purchase, its winning version among all batches added at ``target``."""
    return latest_versions(spark.read.schema(SCHEMAS["purchase_history"]).parquet(target).select(*STATE_COLUMNS))


def _day_states(purchases: DataFrame) -> DataFrame:
    """Per release day, a summary of its purchase rows that changes when rows come, go or change."""
    # Summed, not combined by XOR, in which two copies of a purchase would cancel out.
    rows = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*purchases.columns).cast("decimal(20,0)")))
    return purchases.groupBy(F.to_date("released_at").alias("release_day")).agg(rows.cast("string").alias("day_state"))


def refresh_purchase_features(spark: SparkSession, tables_dir: str, target: str, until: str | None = None,
                              recompute: bool = False, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Bring the stored feature table at ``target`` up to date with the purchases and return it.

    The table is partitioned by ``release_day``. Each day also holds one row
    without a purchase that keeps a summary of the purchases it was built from
    (``day_state``). Only days whose purchases differ from their summary are
    computed and overwritten: new days, earlier days with late purchases, and days
    whose purchases are gone. ``until`` (exclusive day) bounds the refresh.
    Changes in the other tables don't mark a day; ``recompute`` refreshes all.
    """
    names = ["purchases", "product_items", "products", "accounts", "commissions", "coupons", "exchange_rates",
             "subscriptions", "segment_history"]
    t = {n: load_table(spark, tables_dir, n) for n in names}
    before = F.lit(True) if until is None else F.col("released_at") < ts(f"{until} 00:00:00")
    p = t["purchases"].where(in_window(cfg) & before)
    days = _day_states(p)
    if path_exists(spark, target):
        stored = spark.read.parquet(target).where(F.col("purchase_id").isNull())
        if until is not None:
            stored = stored.where(F.col("release_day") < F.lit(until).cast("date"))
        old = stored.select("release_day", F.col("day_state").alias("_old"))
        days = days.join(old, "release_day", "full_outer")
        if not recompute:
            days = days.where(~F.col("day_state").eqNullSafe(F.col("_old")))
    # One row per day of the study window at most.
    changed = days.select("release_day", "day_state").collect()
    if changed:
        first, last = min(r.release_day for r in changed), max(r.release_day for r in changed)
        p = p.where((F.col("released_at") >= ts(f"{first} 00:00:00")) & (F.col("released_at") <= ts(f"{last} 23:59:59.999999"))
                    & F.to_date("released_at").isin([r.release_day for r in changed]))
        rows = purchase_features(p, t["product_items"], t["products"], t["accounts"], t["commissions"], t["coupons"],
                                 t["exchange_rates"], t["subscriptions"], t["segment_history"], cfg)
        summaries = spark.createDataFrame(changed, "release_day date, day_state string")
        refresh_partitions(rows.withColumn("release_day", F.to_date("purchase_release_datetime")).unionByName(
            summaries, allowMissingColumns=True), target, "release_day")
    return spark.read.parquet(target).where(F.col("purchase_id").isNotNull()).drop("day_state")

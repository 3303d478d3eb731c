"""Purchase-side building blocks: de-duplication, the study window, cohort and product resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import in_window, ts


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id.

    Rows sharing a purchase_id are redelivered copies of one row, so keeping any
    one is the same as a full-row DISTINCT, but shuffles only on the id.
    """
    return purchases.dropDuplicates(["purchase_id"])


def purchase_window(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows released within the study window and ordered on or after its start."""
    return df.where(in_window(cfg))


def window_purchases(purchases: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct in-window purchases. The window filter runs before the de-duplication shuffle."""
    return distinct_purchases(purchase_window(purchases, cfg))


def cohort_accounts(accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Accounts created on or after the cohort start (no upper bound)."""
    return accounts.where(F.col("created_at") >= ts(cfg.cohort_since))


def new_buyer_cohort(df: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT,
                     keep: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """Keep purchases whose buyer account (id and bucket) was created on or after the cohort start.

    ``keep`` names account columns to carry along, renamed ``buyer_<name>``.
    """
    acc = cohort_accounts(accounts, cfg).select(
        F.col("user_id").alias("_uid"), F.col("user_bucket").alias("_ubk"),
        *[F.col(c).alias(f"buyer_{c}") for c in keep],
    )
    cond = (F.col("buyer_id") == F.col("_uid")) & (F.col("buyer_bucket") == F.col("_ubk"))
    return df.join(acc, cond, "inner").drop("_uid", "_ubk")


def cohort_purchases(purchases: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct in-window purchases of buyers whose account is in the cohort."""
    base = window_purchases(purchases, cfg).select(
        "purchase_id", "buyer_id", "buyer_bucket", "ordered_at", "released_at", "order_date"
    )
    return new_buyer_cohort(base, accounts, cfg, keep=("created_at", "created_date")).select(
        "purchase_id",
        F.col("buyer_id").alias("user_buyer_id"),
        F.col("ordered_at").alias("purchase_order_datetime"),
        F.col("released_at").alias("purchase_release_datetime"),
        F.col("buyer_created_at").alias("user_creation_datetime"),
        F.col("buyer_created_date").alias("user_creation_date"),
        "order_date",
    )


def item_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items resolved to their product (id and bucket must both match; NULL never matches)."""
    prod = products.select(
        F.col("product_id").alias("_pid"), F.col("product_bucket").alias("_pbk"),
        "producer_id", "producer_bucket", "format_id",
    )
    cond = (F.col("product_id") == F.col("_pid")) & (F.col("product_bucket") == F.col("_pbk"))
    return items.select(
        "item_id", "item_bucket", "product_id", "product_bucket", "subscription_id", "subscription_bucket"
    ).join(prod, cond, "inner").drop("_pid", "_pbk")


def purchase_products(purchases: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Attach item, product and producer to each purchase; dangling items or products drop out.

    Items and products are joined first: both are dimensions, so the large
    purchase side takes part in a single join.
    """
    resolved = item_products(items, products).withColumnRenamed("item_id", "_iid").withColumnRenamed(
        "item_bucket", "_ibk"
    )
    cond = (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk"))
    return purchases.join(resolved, cond, "inner").drop("_iid", "_ibk")


def accounts_created_after_order(purchases: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """In-window purchases whose buyer account was created on a later date than the order."""
    acc = accounts.select(
        F.col("user_id").alias("_uid"), F.col("user_bucket").alias("_ubk"), F.col("created_date").alias("user_creation_date")
    )
    base = window_purchases(purchases, cfg).select("purchase_id", "buyer_id", "buyer_bucket", "order_date")
    cond = (F.col("buyer_id") == F.col("_uid")) & (F.col("buyer_bucket") == F.col("_ubk"))
    return (
        base.join(acc, cond, "inner")
        .where(F.col("user_creation_date") > F.col("order_date"))
        .select("purchase_id", F.col("buyer_id").alias("user_buyer_id"),
                F.col("order_date").alias("purchase_order_date"), "user_creation_date")
    )


def order_bump_extract(purchases: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Checkout attributes of new buyers' in-window purchases, order bumps or not, values unchanged."""
    base = window_purchases(purchases, cfg).select(
        "purchase_id", "buyer_id", "buyer_bucket", "payment_method", "payment_engine", "sale_type",
        "bump_type", "parent_id",
    )
    return new_buyer_cohort(base, accounts, cfg, keep=()).select(
        "purchase_id",
        F.col("payment_method").alias("payment_method_description"),
        F.col("payment_engine").alias("purchase_payment_engine"),
        F.col("sale_type").alias("purchase_sale_type"),
        F.col("bump_type").alias("order_bump_type"),
        F.col("parent_id").alias("purchase_parent_id"),
    )


def purchase_recurrence(purchases: DataFrame) -> DataFrame:
    """Billing-cycle id and number of each purchase (NULL without a billing-cycle record)."""
    return distinct_purchases(purchases.select("purchase_id", "recurrence")).select(
        "purchase_id",
        F.col("recurrence.recurrence_id").alias("recurrency_id"),
        F.col("recurrence.recurrence_number").alias("recurrency_number"),
    )


def affiliated_purchases(purchases: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Purchases whose affiliation id is present in the affiliation dimension (a semi-join)."""
    known = affiliations.select(F.col("affiliation_id").alias("_aid"))
    return purchases.join(known, F.col("affiliation_id") == F.col("_aid"), "left_semi")

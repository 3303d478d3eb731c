"""The purchase feature table: in-window purchases of new buyers with buyer type, product taxonomy,
BRL GMV, subscription, recurrence, coupon and producer segments.

Row multiplicity follows the lookups: a purchase yields one row per producer
sign-up grant of its buyer, per category pairing of its product's topic, per
distinct same-day exchange rate, per feature of its subscription and per
matching segment snapshot. Purchases lacking an item, buyer account in the
cohort, product, extra-info record or producer account are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import buyer_type, ts
from vitrine.operators.buyers import account_types, pivot_slots, rank_transaction_buyers, transaction_buyers
from vitrine.operators.catalog import product_catalog
from vitrine.operators.purchases import window_purchases
from vitrine.operators.revenue import SUBSCRIPTION_COLUMNS, with_coupon, with_gmv_rows, with_subscription
from vitrine.operators.segments import with_segment_at_order, with_segment_current

FEATURE_COLUMNS = [
    "purchase_id", "user_buyer_id", "user_type",
    "user_country", "user_office_name", "user_creation_datetime", "user_creation_date", "prod_signup_datetime",
    "purchase_release_datetime", "purchase_release_date", "purchase_order_datetime", "purchase_order_date",
    "purchase_status", "purchase_payment_type", "purchase_installment_number", "purchase_transaction",
    "product_id", "producer_id", "product_category", "is_club", "has_rating", "total_answers_rating", "avg_rating",
    "category",
    "gmv_value_brl",
    "subscription_id", "is_subs", *[dst for _, dst in SUBSCRIPTION_COLUMNS],
    "subscription_feature_type", "recurrency_id", "recurrency_number", "has_coupon", "coupon_discount_value",
    "segment", "segmentation_final_name",
]


def purchase_features(purchases: DataFrame, items: DataFrame, products: DataFrame, accounts: DataFrame,
                      commissions: DataFrame, coupons: DataFrame, rates: DataFrame, subscriptions: DataFrame,
                      segments: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Build the feature table (42 columns, see :data:`FEATURE_COLUMNS`).

    Plan shape: the window filter reaches the purchases scan; the selective
    cohort join comes first and brings the commission flag along; items are
    joined with the product catalog beforehand, so purchases take part in one
    join for both; the remaining lookups are small dimensions that Spark broadcasts when
    its size estimate allows and shuffles otherwise.
    """
    base = window_purchases(purchases, cfg).select(
        "purchase_id", "buyer_id", "buyer_bucket", "item_id", "item_bucket", "transaction_code", "ordered_at",
        "order_date", "released_at", "release_date", "status", "payment_type", "installments", "total_value",
        "base_value", "currency", "costs", "extra_info", "recurrence",
    ).where(F.col("extra_info").isNotNull())

    buyers = account_types(accounts.where(F.col("created_at") >= ts(cfg.cohort_since)), commissions, cfg,
                           keep=("created_at", "created_date", "country"))
    catalog = product_catalog(products, cfg, keep=("product_bucket", "producer_bucket")).withColumnsRenamed(
        {"product_id": "_pid", "product_bucket": "_pbk"})
    resolved = (
        items.select(F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"), "product_id", "product_bucket",
                     "subscription_id", "subscription_bucket")
        .join(catalog, (F.col("product_id") == F.col("_pid")) & (F.col("product_bucket") == F.col("_pbk")), "inner")
        .drop("_pid", "_pbk", "product_bucket")
    )
    producers = accounts.select(F.col("user_id").alias("_oid"), F.col("user_bucket").alias("_obk"),
                                F.col("office").alias("user_office_name"))
    p = (
        base.join(buyers, (F.col("buyer_id") == F.col("_key")) & (F.col("buyer_bucket") == F.col("_ubk")), "inner")
        .withColumn("user_type", buyer_type("_pure", "_com", "has_186"))
        .join(resolved, (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk")), "inner")
        .join(producers, (F.col("producer_id") == F.col("_oid")) & (F.col("producer_bucket") == F.col("_obk")), "inner")
    )
    p = with_coupon(p, coupons)
    p = with_gmv_rows(p, rates, cfg)
    p = with_subscription(p, subscriptions, cfg, keep_features=True)
    p = with_segment_at_order(p, segments, cfg)
    p = with_segment_current(p, segments)
    p = p.withColumn("prod_signup_datetime", F.explode_outer("_signup_times"))
    p = p.withColumn("subscription_feature_type", F.explode_outer("_features"))
    return p.select(
        "purchase_id",
        F.col("buyer_id").alias("user_buyer_id"),
        "user_type",
        F.col("country").alias("user_country"),
        "user_office_name",
        F.col("created_at").alias("user_creation_datetime"),
        F.col("created_date").alias("user_creation_date"),
        "prod_signup_datetime",
        F.col("released_at").alias("purchase_release_datetime"),
        F.col("release_date").alias("purchase_release_date"),
        F.col("ordered_at").alias("purchase_order_datetime"),
        F.col("order_date").alias("purchase_order_date"),
        F.col("status").alias("purchase_status"),
        F.col("payment_type").alias("purchase_payment_type"),
        F.col("installments").alias("purchase_installment_number"),
        F.col("transaction_code").alias("purchase_transaction"),
        "product_id", "producer_id", "product_category", "is_club", "has_rating", "total_answers_rating",
        "avg_rating", "category",
        F.col("gmv_value_brl").cast("decimal(38,8)").alias("gmv_value_brl"),
        "subscription_id", "is_subs", *[dst for _, dst in SUBSCRIPTION_COLUMNS],
        "subscription_feature_type",
        F.col("recurrence.recurrence_id").alias("recurrency_id"),
        F.col("recurrence.recurrence_number").alias("recurrency_number"),
        "has_coupon", "coupon_discount_value", "segment", "segmentation_final_name",
    )


def features_with_buyer_slots(features: DataFrame, history: DataFrame, accounts: DataFrame,
                              cfg: StudyConfig = DEFAULT, slots: int = 4) -> DataFrame:
    """Extend feature rows with the oldest ``slots`` buyer accounts of each purchase's transaction.

    A transaction without matching history keeps its rows, with NULL slots.
    """
    ranked = rank_transaction_buyers(transaction_buyers(history, accounts, cfg), slots)
    wide = pivot_slots(ranked, slots).withColumnRenamed("purchase_transaction", "_tx")
    cols = [c for i in range(1, slots + 1) for c in (f"user{i}", f"user{i}_date")]
    return features.join(wide, F.col("purchase_transaction") == F.col("_tx"), "left").select(*features.columns, *cols)

"""Sales by who or what brought them in: first purchases of new buyers, affiliates and subscriptions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import bucket_key, first_of, format_label
from vitrine.operators.purchases import cohort_purchases, distinct_purchases, window_purchases
from vitrine.operators.revenue import with_gmv

_PRICE = ["release_date", "currency", "total_value", "base_value", "costs"]


def affiliate_sales(purchases: DataFrame, affiliations: DataFrame, accounts: DataFrame, rates: DataFrame,
                    cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per affiliate, the in-window purchases of its affiliations and the new buyers they brought.

    A new buyer belongs to the affiliate of their first in-window purchase, so no
    buyer counts for two. Purchases with an unknown affiliation, or one without
    an affiliate, belong to nobody.
    """
    sales = with_gmv(window_purchases(purchases.where(F.col("affiliation_id").isNotNull()), cfg).select(
        "purchase_id", "affiliation_id", "buyer_id", *_PRICE), rates, cfg)
    known = affiliations.where(F.col("affiliate_id").isNotNull()).select(
        F.col("affiliation_id").alias("_aid"), "affiliate_id")
    first = first_of([("purchase_order_datetime", "asc"), ("purchase_id", "asc")], ["purchase_id"])
    brought = cohort_purchases(purchases, accounts, cfg).groupBy("user_buyer_id").agg(first.alias("f")).select(
        F.col("f.purchase_id").alias("_first"))
    return (
        sales.join(known, F.col("affiliation_id") == F.col("_aid"))
        .join(brought, F.col("purchase_id") == F.col("_first"), "left")
        .groupBy("affiliate_id")
        .agg(
            F.countDistinct("affiliation_id").alias("affiliations"),
            F.count(F.lit(1)).alias("purchases"),
            F.countDistinct("buyer_id").alias("buyers"),
            F.count("_first").alias("new_buyers"),
            F.sum("gmv_value_brl").cast("decimal(38,8)").alias("gmv_brl"),
        )
    )


def subscription_revenue(subscriptions: DataFrame, purchases: DataFrame, items: DataFrame, rates: DataFrame,
                         cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per subscription, its released purchases over all history, their buyers, billing cycles and BRL value.

    A purchase belongs to the subscription of its item. Subscriptions without
    purchases keep a row with zero counts.
    """
    it = items.where(F.col("subscription_bucket") == bucket_key("subscription_id", cfg.key_buckets)).select(
        F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"), F.col("subscription_id").alias("_sid"))
    released = distinct_purchases(purchases.where(F.col("released_at").isNotNull()).select(
        "purchase_id", "buyer_id", "item_id", "item_bucket", "released_at", "recurrence", *_PRICE))
    billed = with_gmv(released.join(it, (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk"))),
                      rates, cfg).groupBy("_sid").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("buyer_id").alias("buyers"),
        F.max("recurrence.recurrence_number").alias("last_cycle"),
        F.min("released_at").alias("first_released_at"),
        F.max("released_at").alias("last_released_at"),
        F.sum("gmv_value_brl").cast("decimal(38,8)").alias("value_brl"),
    )
    return subscriptions.select("subscription_id").join(billed, F.col("subscription_id") == F.col("_sid"), "left").select(
        "subscription_id", F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce("buyers", F.lit(0)).alias("buyers"),
        "last_cycle", "first_released_at", "last_released_at", "value_brl")


def first_purchase_outcomes(features: DataFrame, purchases: DataFrame, accounts: DataFrame, commissions: DataFrame,
                            rates: DataFrame, days: int = 365, parts: int = 8, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per new buyer in the feature table, what was known at the first purchase and what followed within ``days``.

    Sign-up grants and commissions count only if dated up to the first order.
    Earlier and later purchases are released ones of the same buyer, in or
    outside the study window; the value is that of the first and later ones.
    A buyer's purchases are joined in ``parts`` parts, so that one with very many
    doesn't fall to a single task.
    """
    pick = first_of([("purchase_order_datetime", "asc"), ("purchase_id", "asc")],
                    ["purchase_id", "purchase_order_datetime", "product_id"])
    first = features.groupBy("user_buyer_id").agg(pick.alias("f")).select(
        "user_buyer_id", F.col("f.purchase_id").alias("first_purchase_id"),
        F.col("f.purchase_order_datetime").alias("first_order_datetime"), F.col("f.product_id").alias("product_id"))

    signup = F.exists("roles", lambda g: (g["role_id"] == cfg.signup_role) & (g["granted_at"] <= F.col("first_order_datetime")))
    signups = first.join(accounts.select(F.col("user_id").alias("user_buyer_id"), "roles"), "user_buyer_id").where(
        signup).select("user_buyer_id", F.lit(True).alias("_signup"))
    amount = F.col("producer_value") + F.col("coproducer_value") + F.col("affiliate_value")
    earners = first.join(commissions, F.col("user_buyer_id") == F.col("user_id")).where(
        F.col("accumulated_at") <= F.col("first_order_datetime")).groupBy("user_buyer_id").agg(
        F.sum(amount).alias("_earned")).where(F.col("_earned") > 0).select("user_buyer_id", F.lit(True).alias("_earner"))

    released = with_gmv(distinct_purchases(purchases.where(
        F.col("released_at").isNotNull() & F.col("ordered_at").isNotNull() & F.col("buyer_id").isNotNull()
    ).select("purchase_id", "buyer_id", "ordered_at", *_PRICE)), rates, cfg).withColumn(
        "_part", F.pmod(F.xxhash64("purchase_id"), F.lit(parts)))
    spread = first.withColumn("_first_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    order = F.struct("ordered_at", "purchase_id")
    start = F.struct(F.col("first_order_datetime").alias("ordered_at"), F.col("first_purchase_id").alias("purchase_id"))
    in_time = F.col("ordered_at") <= F.col("first_order_datetime") + F.make_dt_interval(F.lit(days))
    own = released.join(spread, (F.col("buyer_id") == F.col("user_buyer_id")) & (F.col("_part") == F.col("_first_part")))
    outcome = own.groupBy("user_buyer_id").agg(
        F.count(F.when(order < start, True)).alias("earlier_purchases"),
        F.count(F.when((order > start) & in_time, True)).alias("later_purchases"),
        F.sum(F.when((order >= start) & in_time, F.col("gmv_value_brl"))).alias("_value"))
    return (
        first.join(signups, "user_buyer_id", "left").join(earners, "user_buyer_id", "left")
        .join(outcome, "user_buyer_id", "left")
        .select(
            "user_buyer_id", "first_purchase_id", "first_order_datetime", "product_id",
            F.coalesce("_signup", F.lit(False)).alias("had_signup"),
            F.coalesce("_earner", F.lit(False)).alias("had_commission"),
            "earlier_purchases", "later_purchases",
            F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(38,8)").alias("value_brl"),
        )
    )


# Chances that a buyer is drawn more than 0, 1, 2 ... times when as many buyers are drawn as there are.
_DRAWN_MORE = [1 - sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]


def ltv_by_first_format(outcomes: DataFrame, products: DataFrame, draws: int = 1000, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per format of the first purchase's product: buyers, how many return, what they spend, and how sure that is.

    The low and high columns bound the middle 95 % of each figure over ``draws``
    bootstrap samples. Every buyer is in every sample as often as a Poisson draw
    with mean 1 says, made from the buyer's id and the sample's number. So one pass
    over the buyers sums up all samples, no sample is put together anywhere, and
    reruns agree.
    """
    label = products.select("product_id", format_label("format_id", cfg.format_labels).alias("product_category"))
    buyers = outcomes.join(label, "product_id", "left").select(
        "user_buyer_id", "product_category", (F.col("later_purchases") > 0).cast("double").alias("returned"),
        F.col("value_brl").cast("double").alias("value"))
    chance = F.shiftrightunsigned(F.xxhash64("user_buyer_id", "sample"), 11) / float(1 << 53)
    times = sum((F.when(chance < more, 1.0).otherwise(0.0) for more in _DRAWN_MORE[1:]), F.when(chance < _DRAWN_MORE[0], 1.0).otherwise(0.0))
    # Sample 0 holds every buyer once and gives the figures themselves.
    samples = buyers.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(draws)))).withColumn(
        "times", F.when(F.col("sample") == 0, 1.0).otherwise(times)).where("times > 0").groupBy("product_category", "sample").agg(
        F.count(F.lit(1)).alias("buyers"),
        (F.sum(F.col("times") * F.col("returned")) / F.sum("times")).alias("rate"),
        (F.sum(F.col("times") * F.col("value")) / F.sum("times")).alias("mean"),
        F.min("value").alias("least"), F.max("value").alias("most"))
    drawn = lambda c: F.when(F.col("sample") > 0, F.col(c))
    whole = lambda c: F.max(F.when(F.col("sample") == 0, F.col(c)))
    # Rounding may carry a mean of equal values past them.
    bound = lambda c, share: F.greatest(F.least(F.percentile(drawn(c), F.lit(share)), whole("most")), whole("least"))
    return samples.groupBy("product_category").agg(
        whole("buyers").alias("buyers"), whole("rate").alias("repurchase_rate"),
        F.percentile(drawn("rate"), F.lit(0.025)).alias("repurchase_low"),
        F.percentile(drawn("rate"), F.lit(0.975)).alias("repurchase_high"),
        whole("mean").alias("mean_value_brl"), bound("mean", 0.025).alias("value_low"), bound("mean", 0.975).alias("value_high"))

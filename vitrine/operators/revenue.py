"""Money: gross amount, BRL conversion, coupons and subscriptions attached to purchases.

Amounts stay exact decimals throughout. The gross amount keeps its natural
``decimal(20,2)`` width so that multiplying by a ``decimal(12,6)`` rate gives a
``decimal(33,8)`` product without Spark trimming the scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import bucket_key, presence_label
from vitrine.operators.purchases import distinct_purchases, window_purchases


def gross_amount() -> F.Column:
    """The stored total when present, else base value + VAT + instalment interest (missing costs as 0)."""
    costs = F.coalesce(F.col("costs.vat"), F.lit(0)) + F.coalesce(F.col("costs.interest"), F.lit(0))
    return F.coalesce(F.col("total_value").cast("decimal(20,2)"), (F.col("base_value") + costs).cast("decimal(20,2)"))


def purchase_gross_amount(purchases: DataFrame) -> DataFrame:
    """Gross amount of every distinct purchase in its own currency."""
    return distinct_purchases(purchases.select("purchase_id", "currency", "total_value", "base_value", "costs")).select(
        "purchase_id", "currency", gross_amount().cast("decimal(38,2)").alias("gross_amount")
    )


def rates_to_base(rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (day, currency, rate) rows converting into the base currency.

    The table has one row per day and currency pair (a calendar-bounded size),
    so joins against it are planned as broadcasts by Spark's size estimate.
    """
    return rates.where(F.col("to_currency") == cfg.base_currency).select(
        F.col("rate_date").alias("_rd"), F.col("from_currency").alias("_fc"), "rate"
    ).distinct()


def _lookup_currency(cfg: StudyConfig) -> F.Column:
    return F.when(F.col("currency") == cfg.base_currency, F.lit(None).cast("string")).otherwise(F.col("currency"))


def with_gmv_rows(df: DataFrame, rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add ``gross_amount``, ``rate`` and ``gmv_value_brl``; one row per distinct same-day rate.

    A base-currency purchase gets rate 1; a purchase with no rate on its release
    day keeps one row with NULL rate and GMV. No earlier day is used.
    """
    r = rates_to_base(rates, cfg)
    cond = (F.col("release_date") == F.col("_rd")) & (_lookup_currency(cfg) == F.col("_fc"))
    out = df.withColumn("gross_amount", gross_amount()).join(r, cond, "left").drop("_rd", "_fc")
    rate = F.when(F.col("currency") == cfg.base_currency, F.lit(1).cast("decimal(12,6)")).otherwise(F.col("rate"))
    return out.withColumn("rate", rate).withColumn("gmv_value_brl", F.col("gross_amount") * F.col("rate"))


def rate_bounds(rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per day and currency, the smallest and largest rate into the base currency."""
    return rates_to_base(rates, cfg).groupBy("_rd", "_fc").agg(
        F.min("rate").alias("_rmin"), F.max("rate").alias("_rmax")
    )


def with_gmv(df: DataFrame, rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add one ``gmv_value_brl`` per row: the smallest GMV among the day's conflicting rates.

    The smallest of amount x rate is amount x min rate for a non-negative amount
    and amount x max rate for a negative one, so rates are reduced per day and
    currency before the join and the purchase side never fans out.
    """
    r = rate_bounds(rates, cfg)
    cond = (F.col("release_date") == F.col("_rd")) & (_lookup_currency(cfg) == F.col("_fc"))
    g = F.col("gross_amount")
    rate = (
        F.when(F.col("currency") == cfg.base_currency, F.lit(1).cast("decimal(12,6)"))
        .when(g >= 0, F.col("_rmin"))
        .otherwise(F.col("_rmax"))
    )
    return (
        df.withColumn("gross_amount", gross_amount())
        .join(r, cond, "left")
        .withColumn("gmv_value_brl", g * rate)
        .drop("_rd", "_fc", "_rmin", "_rmax")
    )


def purchase_gmv_brl(purchases: DataFrame, rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """BRL GMV of each distinct in-window purchase at its release day's rate(s)."""
    base = window_purchases(purchases, cfg).select(
        "purchase_id", "currency", "release_date", "total_value", "base_value", "costs"
    )
    return with_gmv_rows(base, rates, cfg).select(
        "purchase_id", "currency", "release_date",
        F.col("gross_amount").cast("decimal(38,2)").alias("gross_amount"),
        "rate", F.col("gmv_value_brl").cast("decimal(38,8)").alias("gmv_value_brl"),
    )


def unpriced_gmv_at_last_rate(purchases: DataFrame, rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """In-window purchases without a rate on their release day, priced at the latest earlier rate into BRL.

    Only the distinct release days and currencies are lined up with the rates, at
    most one row per day of the calendar and currency, so no currency's purchases
    meet in one task. They find the rate before them by their order in time, and
    the purchases look their day up. A day with several rates counts with its
    smallest. Later rates are never used.
    """
    foreign = F.col("currency").isNotNull() & (F.col("currency") != cfg.base_currency)
    known = rate_bounds(rates, cfg).select(F.col("_fc").alias("currency"), F.col("_rd").alias("day"), F.col("_rmin").alias("rate"))
    base = window_purchases(purchases, cfg).where(foreign).select(
        "purchase_id", "currency", "release_date", gross_amount().alias("gross_amount"))
    unpriced = base.join(known.select("currency", F.col("day").alias("release_date")), ["currency", "release_date"], "left_anti")
    days = unpriced.where(F.col("release_date").isNotNull()).select(
        "currency", F.col("release_date").alias("day"), F.lit(None).cast("decimal(12,6)").alias("rate")).distinct()
    before = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("rate").isNotNull(), F.struct("day", "rate"))
    last = days.unionByName(known).withColumn("last", F.last(rate, ignorenulls=True).over(before)).where("rate IS NULL").select(
        "currency", F.col("day").alias("release_date"), "last")
    return unpriced.join(last, ["currency", "release_date"], "left").select(
        "purchase_id", "currency", "release_date", F.col("gross_amount").cast("decimal(38,2)").alias("gross_amount"),
        F.col("last.day").alias("rate_date"), F.col("last.rate").alias("rate"),
        (F.col("gross_amount") * F.col("last.rate")).cast("decimal(38,8)").alias("gmv_value_brl"))


def missing_exchange_rates(purchases: DataFrame, rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Release days and foreign currencies of in-window purchases with no same-day rate into BRL."""
    base = window_purchases(purchases, cfg).where(
        F.col("currency").isNotNull() & (F.col("currency") != cfg.base_currency)
    ).select("purchase_id", "currency", "release_date")
    per_day = base.groupBy("release_date", "currency").agg(F.count(F.lit(1)).alias("purchases"))
    known = rates_to_base(rates, cfg).select("_rd", "_fc").distinct()
    cond = (F.col("release_date") == F.col("_rd")) & (F.col("currency") == F.col("_fc"))
    return per_day.join(known, cond, "left_anti")


def exchange_rate_conflicts(rates: DataFrame) -> DataFrame:
    """Day and currency pairs carrying two or more distinct rates."""
    return (
        rates.select("rate_date", "from_currency", "to_currency", "rate").distinct()
        .groupBy("rate_date", "from_currency", "to_currency")
        .agg(F.count(F.lit(1)).alias("distinct_rates"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
        .where(F.col("distinct_rates") >= 2)
    )


SUBSCRIPTION_COLUMNS = [
    ("status", "subs_status"),
    ("recurring_value", "subs_value"),
    ("billing_period", "subs_type"),
    ("due_day", "subs_due_day"),
    ("started_at", "subs_start_datetime"),
    ("cancelled_at", "subs_cancellation_datetime"),
    ("last_paid_at", "subs_last_payment_datetime"),
    ("last_attempt_at", "subs_last_payment_tentative_date"),
]


def with_subscription(df: DataFrame, subscriptions: DataFrame, cfg: StudyConfig = DEFAULT,
                      keep_features: bool = False) -> DataFrame:
    """Attach the item's subscription (``subscription_id`` and ``subscription_bucket`` columns of ``df``).

    The subscription matches on its id and on its id modulo 10 against the
    item's stored bucket. Output ids and attributes come from the matched side,
    so a dangling id gives NULL; ``is_subs`` is ``subscription`` only for a
    matched subscription with a plan.
    """
    subs = subscriptions.select(
        F.col("subscription_id").alias("_sid"),
        bucket_key("subscription_id", cfg.key_buckets).alias("_sbk"),
        F.col("plan_id").alias("_plan"),
        *[F.col(src).alias(dst) for src, dst in SUBSCRIPTION_COLUMNS],
        *([F.col("features").alias("_features")] if keep_features else []),
    )
    cond = (F.col("subscription_id") == F.col("_sid")) & (F.col("subscription_bucket") == F.col("_sbk"))
    return (
        df.join(subs, cond, "left")
        .withColumn("subscription_id", F.col("_sid"))
        .withColumn("is_subs", presence_label("_plan", "subscription", "single-payment"))
        .drop("_sid", "_sbk", "_plan")
    )


def _purchase_items(purchases: DataFrame, items: DataFrame) -> DataFrame:
    it = items.select(
        F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"), "subscription_id", "subscription_bucket"
    )
    base = distinct_purchases(purchases.select("purchase_id", "item_id", "item_bucket"))
    cond = (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk"))
    return base.join(it, cond, "inner").select("purchase_id", "subscription_id", "subscription_bucket")


def purchase_subscriptions(purchases: DataFrame, items: DataFrame, subscriptions: DataFrame,
                           cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Subscription attributes of each distinct purchase whose item is known."""
    out = with_subscription(_purchase_items(purchases, items), subscriptions, cfg)
    return out.select("purchase_id", "subscription_id", "is_subs", *[dst for _, dst in SUBSCRIPTION_COLUMNS])


def subscription_feature_rows(purchases: DataFrame, items: DataFrame, subscriptions: DataFrame,
                              cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per feature of each purchase's matched subscription; one NULL row when there is none."""
    out = with_subscription(_purchase_items(purchases, items), subscriptions, cfg, keep_features=True)
    return out.select("purchase_id", "subscription_id", F.explode_outer("_features").alias("subscription_feature_type"))


def with_coupon(df: DataFrame, coupons: DataFrame) -> DataFrame:
    """Add ``has_coupon`` and ``coupon_discount_value`` from the coupon of the purchase's extra-info record."""
    c = coupons.select(F.col("coupon_id").alias("_cid"), F.col("coupon_bucket").alias("_cbk"),
                       F.col("discount_value").alias("coupon_discount_value"))
    cond = (F.col("extra_info.coupon_id") == F.col("_cid")) & (F.col("extra_info.coupon_bucket") == F.col("_cbk"))
    return (
        df.join(c, cond, "left")
        .withColumn("has_coupon", presence_label("_cid", "has_coupon", "no_coupon"))
        .drop("_cid", "_cbk")
    )


def purchase_coupons(purchases: DataFrame, coupons: DataFrame) -> DataFrame:
    """Coupon flag and discount of each distinct purchase that has an extra-info record."""
    base = distinct_purchases(purchases.where(F.col("extra_info").isNotNull()).select("purchase_id", "extra_info"))
    return with_coupon(base, coupons).select("purchase_id", "has_coupon", "coupon_discount_value")

"""Monthly and per-entity reports over purchases, buyers, coupons, subscriptions and segments.

Distinct counts over few groups (months, labels, segments) are computed in two
map-side-combined steps, first per (group, entity) and then per group, so a
large group never funnels all its entities through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import format_label, month_key, ts
from vitrine.operators.buyers import with_buyer_type
from vitrine.operators.purchases import (
    cohort_purchases,
    distinct_purchases,
    item_products,
    new_buyer_cohort,
    purchase_products,
    window_purchases,
)
from vitrine.operators.revenue import with_gmv

_GMV_INPUT = ["purchase_id", "item_id", "item_bucket", "order_date", "release_date", "currency", "total_value",
              "base_value", "costs"]


def priced_window_products(purchases: DataFrame, items: DataFrame, products: DataFrame, rates: DataFrame,
                           cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct in-window purchases resolved to products, with one BRL GMV each (smallest on rate conflicts)."""
    base = window_purchases(purchases.select(*_GMV_INPUT, "released_at", "ordered_at"), cfg)
    return with_gmv(purchase_products(base, items, products), rates, cfg)


def gmv_by_month_and_format(purchases: DataFrame, items: DataFrame, products: DataFrame, rates: DataFrame,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per order month and format label: purchases, BRL GMV and purchases without a price."""
    p = priced_window_products(purchases, items, products, rates, cfg)
    return p.groupBy(
        month_key("order_date").alias("order_month"), format_label("format_id", cfg.format_labels).alias("product_category")
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("gmv_value_brl").cast("decimal(38,8)").alias("gmv_brl"),
        F.count(F.when(F.col("gmv_value_brl").isNull(), True)).alias("unpriced"),
    )


def gmv_by_segment_month(purchases: DataFrame, items: DataFrame, products: DataFrame, segments: DataFrame,
                         rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per order month and producer segment at order time: purchases, producers and BRL GMV.

    Snapshots are reduced to one (smallest) segment per producer and month before
    the join, so purchases never fan out.
    """
    snap = segments.where(F.col("month_key") >= cfg.segment_since_month).groupBy("user_id", "user_bucket", "month_key").agg(
        F.min("segment").alias("segment")
    ).select(F.col("user_id").alias("_suid"), F.col("user_bucket").alias("_subk"), F.col("month_key").alias("_m"), "segment")
    p = priced_window_products(purchases, items, products, rates, cfg).withColumn("order_month", month_key("order_date"))
    cond = (F.col("producer_id") == F.col("_suid")) & (F.col("producer_bucket") == F.col("_subk")) & (
        F.col("order_month") == F.col("_m"))
    per_producer = p.join(snap, cond, "left").groupBy("order_month", "segment", "producer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gmv_value_brl").alias("_g")
    )
    return per_producer.groupBy("order_month", "segment").agg(
        F.sum("_n").cast("bigint").alias("purchases"),
        F.count("producer_id").alias("producers"),
        F.sum("_g").cast("decimal(38,8)").alias("gmv_brl"),
    )


def buyer_type_mix_by_month(purchases: DataFrame, accounts: DataFrame, commissions: DataFrame,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct buyers and purchases per order month and buyer type among in-window purchases."""
    base = window_purchases(purchases, cfg).select("purchase_id", "buyer_id", "buyer_bucket", "order_date")
    typed = with_buyer_type(base, accounts, commissions, cfg).withColumn("order_month", month_key("order_date"))
    per_buyer = typed.groupBy("order_month", "user_type", "buyer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_buyer.groupBy("order_month", "user_type").agg(
        F.count("buyer_id").alias("buyers"), F.sum("_n").cast("bigint").alias("purchases")
    )


def top_producers_by_gmv_per_month(purchases: DataFrame, items: DataFrame, products: DataFrame, rates: DataFrame,
                                   cfg: StudyConfig = DEFAULT, top: int = 10) -> DataFrame:
    """The ``top`` producers by BRL GMV in each order month (ties by smaller producer id).

    The rank filter lets Spark keep a per-partition top-``top`` before the
    month shuffle, so each task sends at most ``top`` rows per month.
    """
    p = priced_window_products(purchases, items, products, rates, cfg).where(F.col("producer_id").isNotNull())
    per = p.groupBy(month_key("order_date").alias("order_month"), "producer_id").agg(
        F.sum("gmv_value_brl").cast("decimal(38,8)").alias("gmv_brl"), F.count(F.lit(1)).alias("purchases")
    ).where(F.col("gmv_brl").isNotNull())
    w = Window.partitionBy("order_month").orderBy(F.col("gmv_brl").desc(), F.col("producer_id").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "order_month", "rank", "producer_id", "gmv_brl", "purchases"
    )


def new_buyer_repurchase_by_cohort_month(purchases: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per account-creation month: new buyers with an in-window purchase and how many bought again."""
    cp = cohort_purchases(purchases, accounts, cfg).withColumn("creation_month", month_key("user_creation_date"))
    per_day = cp.groupBy("creation_month", "user_buyer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    per_buyer = per_day.groupBy("creation_month", "user_buyer_id").agg(
        F.sum("_n").alias("_purchases"), F.count(F.lit(1)).alias("_days")
    )
    return per_buyer.groupBy("creation_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_purchases") >= 2, True)).alias("repeat_buyers"),
        F.count(F.when(F.col("_days") >= 2, True)).alias("repeat_buyers_2_days"),
    ).withColumn("repurchase_rate", F.col("repeat_buyers") / F.col("buyers"))


def buyer_window_value(purchases: DataFrame, accounts: DataFrame, rates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per new buyer: in-window purchases, BRL GMV and first and last order times."""
    base = window_purchases(purchases.select(*_GMV_INPUT, "buyer_id", "buyer_bucket", "ordered_at", "released_at"), cfg)
    acc = accounts.where(F.col("created_at") >= ts(cfg.cohort_since)).select(
        F.col("user_id").alias("_uid"), F.col("user_bucket").alias("_ubk"), F.col("created_at").alias("user_creation_datetime")
    )
    cond = (F.col("buyer_id") == F.col("_uid")) & (F.col("buyer_bucket") == F.col("_ubk"))
    priced = with_gmv(base.join(acc, cond, "inner"), rates, cfg)
    return priced.groupBy(F.col("buyer_id").alias("user_buyer_id")).agg(
        F.max("user_creation_datetime").alias("user_creation_datetime"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("gmv_value_brl").cast("decimal(38,8)").alias("gmv_brl"),
        F.min("ordered_at").alias("first_order_datetime"),
        F.max("ordered_at").alias("last_order_datetime"),
    )


def cohort_value_curve(purchases: DataFrame, accounts: DataFrame, rates: DataFrame,
                       cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Value curve of new buyers grouped by the month of their first in-window order.

    One row per cohort month and number of months since it in which at least one
    of the cohort's buyers ordered: cohort size, active buyers, purchases, BRL
    GMV, GMV accumulated since the cohort month, that total per cohort buyer and
    the share of the cohort that was active.

    Purchases are first summed per buyer and order month (combined map-side, so
    a buyer holding a large share of rows sends one row per month and task);
    the first month is then a window over each buyer's at most a few dozen
    monthly rows, and the curve is accumulated over the small per-cohort table.
    """
    base = window_purchases(purchases.select(*_GMV_INPUT, "buyer_id", "buyer_bucket", "ordered_at", "released_at"), cfg)
    priced = with_gmv(new_buyer_cohort(base, accounts, cfg, keep=()), rates, cfg)
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    per_month = priced.groupBy("buyer_id", month.alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gmv_value_brl").alias("_g")
    )
    first = per_month.withColumn("_c", F.min("_m").over(Window.partitionBy("buyer_id")))
    curve = first.groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("_n").cast("bigint").alias("purchases"),
        F.sum("_g").alias("_g"),
    )
    cohort = Window.partitionBy("_c")
    running = cohort.orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.sum(F.when(F.col("months_since_first") == 0, F.col("active_buyers"))).over(cohort)
    out = curve.select(
        F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
        .alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        size.cast("bigint").alias("cohort_buyers"),
        "active_buyers",
        "purchases",
        F.col("_g").cast("decimal(38,8)").alias("gmv_brl"),
        F.sum("_g").over(running).cast("decimal(38,8)").alias("cumulative_gmv_brl"),
    )
    return out.withColumn(
        "cumulative_gmv_per_buyer", F.col("cumulative_gmv_brl").cast("double") / F.col("cohort_buyers")
    ).withColumn("active_share", F.col("active_buyers") / F.col("cohort_buyers"))


def time_to_second_purchase(purchases: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """How soon new buyers buy again, per month of their first in-window order.

    One row per cohort month: cohort buyers, buyers with a second in-window
    purchase, their share, and the 25th, 50th, 75th and 90th percentiles and the
    mean of the whole days from the first order to the second (linear
    interpolation between ranks; NULL when nobody bought again). Orders are
    ranked by order time, ties by the smaller purchase id.

    Only each buyer's first two purchases are needed: the rank filter lets Spark
    keep at most two rows per buyer in every map task before the shuffle, so a
    buyer with a large share of purchases sends a handful of rows. Day gaps are
    whole days bounded by the window, so the exact percentiles hold at most one
    count per distinct gap in memory, whatever the cohort size.
    """
    base = new_buyer_cohort(window_purchases(purchases.select("purchase_id", "buyer_id", "buyer_bucket", "ordered_at",
                                                              "released_at"), cfg), accounts, cfg, keep=())
    first_two = Window.partitionBy("buyer_id").orderBy(F.col("ordered_at").asc(), F.col("purchase_id").asc())
    ranked = base.select("buyer_id", "ordered_at", F.row_number().over(first_two).alias("_rank")).where(
        F.col("_rank") <= 2)
    per_buyer = ranked.groupBy("buyer_id").agg(
        F.min(F.when(F.col("_rank") == 1, F.col("ordered_at"))).alias("_first"),
        F.min(F.when(F.col("_rank") == 2, F.col("ordered_at"))).alias("_second"),
    ).select(
        F.date_format("_first", "yyyy-MM").alias("cohort_month"),
        F.datediff(F.to_date("_second"), F.to_date("_first")).alias("_days"),
    )
    levels = [0.25, 0.5, 0.75, 0.9]
    out = per_buyer.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("_days").alias("repeat_buyers"),
        F.percentile(F.col("_days"), levels).alias("_q"),
        F.avg("_days").alias("mean_days_to_second"),
    )
    return out.select(
        "cohort_month", "buyers", "repeat_buyers",
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"),
        *[F.col("_q")[i].alias(name) for i, name in enumerate(
            ["p25_days_to_second", "median_days_to_second", "p75_days_to_second", "p90_days_to_second"])],
        "mean_days_to_second",
    )


def second_purchase_destination(purchases: DataFrame, items: DataFrame, products: DataFrame, accounts: DataFrame,
                                cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Where new buyers' second in-window purchase goes, per format of their first purchase.

    Each new buyer gets one destination: ``none`` (no second in-window purchase),
    ``same_product``, ``same_producer`` (another product of the first purchase's
    producer), ``other_producer``, or ``unknown`` when a purchase's product, or
    the producer needed to tell the last two apart, cannot be resolved. One row
    per (first-purchase format label, ``unknown`` when unresolved, destination):
    buyers and their share of the format's new buyers. Orders are ranked by
    order time, ties by the smaller purchase id.

    As in :func:`time_to_second_purchase`, the rank filter keeps at most two rows
    per buyer and map task before the shuffle; only those rows are resolved to
    products.
    """
    base = new_buyer_cohort(window_purchases(purchases.select(
        "purchase_id", "buyer_id", "buyer_bucket", "item_id", "item_bucket", "ordered_at", "released_at"), cfg),
        accounts, cfg, keep=())
    first_two = Window.partitionBy("buyer_id").orderBy(F.col("ordered_at").asc(), F.col("purchase_id").asc())
    ranked = base.select("buyer_id", "item_id", "item_bucket", F.row_number().over(first_two).alias("_rank")).where(
        F.col("_rank") <= 2)
    resolved = item_products(items, products).select(
        F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"), "product_id", "producer_id", "format_id")
    placed = ranked.join(resolved, (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk")),
                         "left")

    def at(rank: int, col: str) -> F.Column:
        return F.max(F.when(F.col("_rank") == rank, F.col(col)))

    per_buyer = placed.groupBy("buyer_id").agg(
        F.max(F.col("_rank") == 2).alias("_has_second"),
        at(1, "product_id").alias("_p1"), at(2, "product_id").alias("_p2"),
        at(1, "producer_id").alias("_o1"), at(2, "producer_id").alias("_o2"),
        at(1, "format_id").alias("_f1"),
    )
    destination = (
        F.when(~F.col("_has_second"), F.lit("none"))
        .when(F.col("_p1").isNull() | F.col("_p2").isNull(), F.lit("unknown"))
        .when(F.col("_p1") == F.col("_p2"), F.lit("same_product"))
        .when(F.col("_o1").isNull() | F.col("_o2").isNull(), F.lit("unknown"))
        .when(F.col("_o1") == F.col("_o2"), F.lit("same_producer"))
        .otherwise(F.lit("other_producer"))
    )
    counts = per_buyer.groupBy(
        F.coalesce(format_label(F.col("_f1"), cfg.format_labels), F.lit("unknown")).alias("first_format"),
        destination.alias("destination"),
    ).agg(F.count(F.lit(1)).alias("buyers"))
    return counts.withColumn(
        "share_of_format", F.col("buyers") / F.sum("buyers").over(Window.partitionBy("first_format")))


def producer_buyer_retention(purchases: DataFrame, items: DataFrame, products: DataFrame, accounts: DataFrame,
                             cfg: StudyConfig = DEFAULT) -> DataFrame:
    """New buyers each producer acquired in the window and how many came back to it.

    A producer acquires a new buyer when the buyer's first in-window purchase
    (order time, ties by the smaller purchase id) is one of its products; a
    first purchase whose product cannot be resolved acquires the buyer for
    nobody. One row per acquiring producer: acquired buyers, those with another
    in-window purchase of the same producer's products, those further purchases,
    and the share of acquired buyers who came back.

    Every step is an aggregate combined map-side (first purchase per buyer, then
    purchases per buyer and producer), so a buyer or a producer with a large
    share of purchases never gathers its rows in one task.
    """
    base = new_buyer_cohort(window_purchases(purchases.select(
        "purchase_id", "buyer_id", "buyer_bucket", "item_id", "item_bucket", "ordered_at", "released_at"), cfg),
        accounts, cfg, keep=())
    resolved = item_products(items, products).select(
        F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"), "producer_id")
    placed = base.join(resolved, (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk")),
                       "left")
    first = placed.groupBy("buyer_id").agg(
        F.min(F.struct("ordered_at", "purchase_id", "producer_id")).alias("_f")).select(
        F.col("buyer_id").alias("_b"), F.col("_f.producer_id").alias("_p")).where(F.col("_p").isNotNull())
    per_producer = placed.where(F.col("producer_id").isNotNull()).groupBy("buyer_id", "producer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    kept = first.join(per_producer, (F.col("_b") == F.col("buyer_id")) & (F.col("_p") == F.col("producer_id")),
                      "inner")
    out = kept.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("acquired_buyers"),
        F.count(F.when(F.col("_n") >= 2, True)).alias("returning_buyers"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeat_purchases"),
    )
    return out.withColumn("return_rate", F.col("returning_buyers") / F.col("acquired_buyers"))


def coupon_usage_summary(purchases: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per used coupon: distinct purchases, distinct buyers and the stated discount times purchases."""
    base = distinct_purchases(purchases.where(F.col("extra_info.coupon_id").isNotNull()).select(
        "purchase_id", "buyer_id", "extra_info"))
    c = coupons.select(F.col("coupon_id").alias("_cid"), F.col("coupon_bucket").alias("_cbk"))
    cond = (F.col("extra_info.coupon_id") == F.col("_cid")) & (F.col("extra_info.coupon_bucket") == F.col("_cbk"))
    per_buyer = base.join(c, cond, "inner").groupBy(F.col("_cid").alias("coupon_id"), "buyer_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    used = per_buyer.groupBy("coupon_id").agg(F.sum("_n").cast("bigint").alias("purchases"),
                                              F.count("buyer_id").alias("buyers"))
    return used.join(coupons.select("coupon_id", "coupon_code", "discount_value"), "coupon_id").select(
        "coupon_id", "coupon_code", "purchases", "buyers",
        (F.col("discount_value") * F.col("purchases")).cast("decimal(38,2)").alias("discount_total"),
    )


def subscription_churn_by_start_month(subscriptions: DataFrame) -> DataFrame:
    """Per start month: subscriptions, cancelled ones, those cancelled within 90 days, and those with a plan."""
    within = F.timestamp_diff("SECOND", F.col("started_at"), F.col("cancelled_at")) < 7_776_000
    return subscriptions.groupBy(month_key("started_at").alias("start_month")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count("cancelled_at").alias("cancelled"),
        F.count(F.when(within, True)).alias("cancelled_90d"),
        F.count("plan_id").alias("with_plan"),
    )


def order_bump_attach_rate_by_month(purchases: DataFrame) -> DataFrame:
    """Per order month: non-bump purchases, those that received a bump, the share, and bumps ordered that month."""
    base = distinct_purchases(purchases.select("purchase_id", "order_date", "bump_type", "parent_id"))
    is_bump = F.col("bump_type").isNotNull() & F.col("parent_id").isNotNull()
    bumps = base.where(is_bump)
    parents = bumps.select(F.col("parent_id").alias("_pid")).distinct()
    main = base.where(~is_bump).join(
        parents.withColumn("_has", F.lit(True)), F.col("purchase_id") == F.col("_pid"), "left"
    )
    per_month = main.groupBy(month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count("_has").alias("with_bump")
    )
    bump_months = bumps.groupBy(month_key("order_date").alias("order_month")).agg(F.count(F.lit(1)).alias("_b"))
    return per_month.join(bump_months, "order_month", "left").select(
        "order_month", "purchases", "with_bump", (F.col("with_bump") / F.col("purchases")).alias("attach_rate"),
        F.coalesce(F.col("_b"), F.lit(0)).alias("bump_purchases"),
    )


def refund_rate_by_format(purchases: DataFrame, items: DataFrame, products: DataFrame,
                          cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per format label: released purchases and the share refunded or charged back."""
    base = distinct_purchases(purchases.where(F.col("released_at").isNotNull()).select(
        "purchase_id", "item_id", "item_bucket", "status"))
    status = F.upper(F.trim(F.col("status")))
    return purchase_products(base, items, products).groupBy(
        format_label("format_id", cfg.format_labels).alias("product_category")
    ).agg(
        F.count(F.lit(1)).alias("released"),
        F.count(F.when(status.isin("REFUNDED", "CHARGEBACK"), True)).alias("refunded"),
    ).withColumn("refund_rate", F.col("refunded") / F.col("released"))


def active_subscriptions_by_month(subscriptions: DataFrame, first_month: str = "2020-07",
                                  last_month: str = "2023-06") -> DataFrame:
    """Subscriptions active at each month end in the range, and their summed recurring value.

    Each subscription becomes two events, +1 in its start month and -1 in the
    month whose start it is no longer active at; events are summed per month
    (map-side combined) and accumulated over the calendar. The calendar is
    derived from the two range parameters, so the final running sum runs over
    one row per month, never over subscriptions.
    """
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    start_m = F.trunc(F.to_date("started_at"), "month")
    end_m = F.trunc(F.to_date("cancelled_at"), "month")
    s = subscriptions.where(F.col("started_at").isNotNull()).select(
        start_m.alias("_s"), end_m.alias("_e"), F.col("recurring_value").alias("_v")
    ).where(F.col("_e").isNull() | (F.col("_e") > F.col("_s")))
    valued = F.col("_v").isNotNull().cast("bigint")
    plus = s.select(F.greatest(F.col("_s"), first).alias("_m"), F.lit(1).cast("bigint").alias("_d"),
                    valued.alias("_dv"), F.coalesce(F.col("_v"), F.lit(0)).alias("_val"))
    minus = s.where(F.col("_e").isNotNull()).select(
        F.greatest(F.col("_e"), first).alias("_m"), F.lit(-1).cast("bigint").alias("_d"), (-valued).alias("_dv"),
        (-F.coalesce(F.col("_v"), F.lit(0))).alias("_val"))
    deltas = plus.unionByName(minus).where(F.col("_m") <= last).groupBy("_m").agg(
        F.sum("_d").alias("_d"), F.sum("_dv").alias("_dv"), F.sum("_val").alias("_val")
    )
    spark = subscriptions.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    w = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = calendar.join(deltas, "_m", "left").select(
        "_m",
        F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(w).alias("active_subscriptions"),
        F.sum(F.coalesce(F.col("_dv"), F.lit(0))).over(w).alias("_valued"),
        F.sum(F.coalesce(F.col("_val"), F.lit(0))).over(w).alias("_sum"),
    )
    return running.select(
        month_key("_m").alias("month"),
        F.col("active_subscriptions").cast("bigint").alias("active_subscriptions"),
        F.when(F.col("_valued") > 0, F.col("_sum")).cast("decimal(38,2)").alias("recurring_value_sum"),
    )


def new_buyer_country_mix(purchases: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """New buyers with an in-window purchase per creation month and normalised country."""
    buyers = cohort_purchases(purchases, accounts, cfg).select("user_buyer_id").distinct()
    acc = accounts.select(F.col("user_id").alias("user_buyer_id"), month_key("created_date").alias("creation_month"),
                          F.upper(F.trim(F.col("country"))).alias("country"))
    return buyers.join(acc, "user_buyer_id").groupBy("creation_month", "country").agg(
        F.count(F.lit(1)).alias("buyers"))


OBSERVED_UNTIL = "2023-07-01 00:00:00"


def subscription_survival(subscriptions: DataFrame, until: str = OBSERVED_UNTIL, month_days: int = 30) -> DataFrame:
    """Share of subscriptions still running at each month of age, per billing period (Kaplan-Meier estimate).

    A subscription still running at ``until`` counts as at risk up to its present
    age and then leaves the estimate without counting as cancelled. Ages are
    whole days, so each billing period is reduced to one row per day of age before
    anything is ordered.
    """
    end = ts(until)
    cancelled = F.coalesce(F.col("cancelled_at") < end, F.lit(False))
    seconds = F.timestamp_diff("SECOND", F.col("started_at"), F.when(cancelled, F.col("cancelled_at")).otherwise(end))
    ages = subscriptions.where(F.col("started_at") < end).select(
        "subscription_id", "billing_period", F.floor(F.greatest(seconds, F.lit(0)) / 86400).alias("age"), cancelled.alias("cancelled"),
    ).dropDuplicates(["subscription_id"]).groupBy("billing_period", "age").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("cancelled"), True)).alias("cancelled"))
    older = Window.partitionBy("billing_period").orderBy(F.col("age").desc())
    months = ages.withColumn("at_risk", F.sum("n").over(older)).groupBy(
        "billing_period", F.floor(F.col("age") / month_days).cast("int").alias("age_month")).agg(
        F.sum("n").alias("n"), F.product(1 - F.col("cancelled") / F.col("at_risk")).alias("kept"))
    every = months.groupBy("billing_period").agg(F.max("age_month").alias("last")).select(
        "billing_period", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("age_month"))
    same = F.col("e.billing_period").eqNullSafe(F.col("m.billing_period")) & (F.col("e.age_month") == F.col("m.age_month"))
    by_month = Window.partitionBy("billing_period").orderBy("age_month")
    return every.alias("e").join(months.alias("m"), same, "left").select("e.*", "n", "kept").select(
        "billing_period", "age_month",
        F.sum("n").over(by_month.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce(F.product("kept").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("survival"))

"""Bounded-error summaries: distinct buyers, amount quantiles, heavy-hitter products.

Each is a mergeable aggregate with partial (map-side) aggregation, so the
shuffle carries one small sketch per group and task, however skewed the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import format_label, month_key
from vitrine.operators.purchases import distinct_purchases, purchase_products
from vitrine.operators.revenue import gross_amount


def approx_distinct_buyers_per_product(purchases: DataFrame, items: DataFrame, products: DataFrame,
                                       lg_config: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per product reached by a purchase.

    A sketch of size 2 ** ``lg_config`` has a relative standard deviation below
    1%, which keeps every product within 5%. Small groups are counted from the
    values themselves, exactly, and take little space. Copies of a
    purchase repeat its buyer, so they need no de-duplication for a distinct count.
    """
    base = purchase_products(purchases.select("purchase_id", "buyer_id", "item_id", "item_bucket"), items, products)
    return base.groupBy("product_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", F.lit(lg_config))), F.lit(0)).cast("double").alias(
            "buyers_estimate")
    )


def gross_amount_quantiles_by_format(purchases: DataFrame, items: DataFrame, products: DataFrame,
                                     cfg: StudyConfig = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of base-currency gross amounts per format label.

    ``percentile_approx`` returns values present in the group with rank error at
    most n / ``accuracy``.
    """
    base = distinct_purchases(
        purchases.where(F.col("currency") == cfg.base_currency).select(
            "purchase_id", "item_id", "item_bucket", "total_value", "base_value", "costs"
        )
    )
    priced = purchase_products(base, items, products).select(
        format_label("format_id", cfg.format_labels).alias("product_category"),
        gross_amount().cast("double").alias("_g"),
    ).where(F.col("_g").isNotNull())
    return priced.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("_g", [0.5, 0.9], accuracy).alias("_q"),
    ).select("product_category", "purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitter_products_by_month(purchases: DataFrame, items: DataFrame, products: DataFrame,
                                   min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of a month's distinct purchases, with their exact share.

    Counting per (month, product) with map-side combining is exact and its
    shuffle is bounded by the number of distinct (month, product) pairs, so no
    approximate frequency sketch is needed; the reported share has zero error.
    """
    base = distinct_purchases(purchases.select("purchase_id", "item_id", "item_bucket", "order_date"))
    counts = purchase_products(base, items, products).groupBy(
        month_key("order_date").alias("order_month"), "product_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("order_month").agg(F.sum("_n").alias("_total"))
    return (
        counts.join(totals, "order_month")
        .select("order_month", "product_id", (F.col("_n") / F.col("_total")).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )

"""Per-key extracts: first purchase per product and per producer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import first_of
from vitrine.operators.purchases import distinct_purchases, purchase_products

_EARLIEST = [("ordered_at", "asc_nulls_last"), ("purchase_id", "asc")]


def first_purchase_per_product(purchases: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The earliest purchase of each product over all history (NULL times last, ties by smaller id).

    The pick is a map-side-combined ``min``: the best-selling product costs one
    row per task in the shuffle, not all of its purchases.
    """
    base = distinct_purchases(purchases.select("purchase_id", "item_id", "item_bucket", "ordered_at"))
    return (
        purchase_products(base, items, products)
        .groupBy("product_id")
        .agg(first_of(_EARLIEST, ["purchase_id", "ordered_at"]).alias("f"))
        .select(F.col("f.purchase_id").alias("purchase_id"), "product_id",
                F.col("f.ordered_at").alias("purchase_order_datetime"))
    )


def producer_first_sale(purchases: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per producer: first sale, distinct products sold and distinct purchases, over all history.

    Aggregated per (producer, product) first and then per producer, so neither a
    hot product nor a hot producer is gathered whole.
    """
    base = distinct_purchases(purchases.select("purchase_id", "item_id", "item_bucket", "ordered_at"))
    per_product = (
        purchase_products(base, items, products)
        .where(F.col("producer_id").isNotNull())
        .groupBy("producer_id", "product_id")
        .agg(first_of(_EARLIEST, ["purchase_id", "ordered_at"]).alias("f"), F.count(F.lit(1)).alias("_n"))
    )
    return per_product.groupBy("producer_id").agg(
        F.min("f").alias("f"), F.count(F.lit(1)).alias("products_sold"), F.sum("_n").cast("bigint").alias("purchases")
    ).select("producer_id", F.col("f.purchase_id").alias("first_purchase_id"),
             F.col("f.ordered_at").alias("first_sale_at"), "products_sold", "purchases")

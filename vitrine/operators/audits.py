"""Data-quality audits of the raw tables: dangling references, bucket keys, join losses, unsold products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import ts
from vitrine.operators.purchases import distinct_purchases, item_products, window_purchases


def _count_as(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("dangling")).select(F.lit(name).alias("check_name"), "dangling")


def _dangling(df: DataFrame, col: F.Column, target: DataFrame, target_col: str) -> DataFrame:
    keys = target.select(F.col(target_col).alias("_k")).distinct()
    return df.where(col.isNotNull()).join(keys, col == F.col("_k"), "left_anti")


def dangling_reference_audit(purchases: DataFrame, items: DataFrame, products: DataFrame, accounts: DataFrame,
                             coupons: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count references, by id alone, that point to no row of their target table; every check is listed."""
    p = distinct_purchases(purchases.select("purchase_id", "buyer_id", "item_id", "extra_info", "parent_id"))
    checks = [
        ("purchase_buyer", p, F.col("buyer_id"), accounts, "user_id"),
        ("purchase_item", p, F.col("item_id"), items, "item_id"),
        ("purchase_coupon", p, F.col("extra_info.coupon_id"), coupons, "coupon_id"),
        ("bump_parent", p, F.col("parent_id"), purchases, "purchase_id"),
        ("item_product", items, F.col("product_id"), products, "product_id"),
        ("item_subscription", items, F.col("subscription_id"), subscriptions, "subscription_id"),
        ("product_producer", products, F.col("producer_id"), accounts, "user_id"),
    ]
    parts = [_count_as(_dangling(src, col, tgt, tcol), name) for name, src, col, tgt, tcol in checks]
    return reduce(DataFrame.unionByName, parts)


# Audited (table, id column, bucket column) triples.
BUCKET_PAIRS: list[tuple[str, str, str]] = [
    ("purchases", "purchase_id", "purchase_bucket"),
    ("purchases", "buyer_id", "buyer_bucket"),
    ("purchases", "item_id", "item_bucket"),
    ("purchases", "extra_info.coupon_id", "extra_info.coupon_bucket"),
    ("purchase_history", "buyer_id", "buyer_bucket"),
    ("product_items", "item_id", "item_bucket"),
    ("product_items", "product_id", "product_bucket"),
    ("product_items", "subscription_id", "subscription_bucket"),
    ("products", "product_id", "product_bucket"),
    ("products", "producer_id", "producer_bucket"),
    ("accounts", "user_id", "user_bucket"),
    ("coupons", "coupon_id", "coupon_bucket"),
    ("segment_history", "user_id", "user_bucket"),
]


def key_bucket_audit(tables: dict[str, DataFrame], buckets: int = 10) -> DataFrame:
    """Per (table, id column): rows with an id, rows with a NULL bucket, rows whose bucket is not id mod ``buckets``.

    Each table is scanned once: all of its pairs are counted in one aggregation.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in BUCKET_PAIRS):
        pairs = [(i, b) for t, i, b in BUCKET_PAIRS if t == table]
        aggs = []
        for n, (id_col, bk_col) in enumerate(pairs):
            i, b = F.col(id_col), F.col(bk_col)
            aggs += [
                F.count(i).alias(f"c{n}"),
                F.count(F.when(i.isNotNull() & b.isNull(), True)).alias(f"n{n}"),
                F.count(F.when(i.isNotNull() & b.isNotNull() & (b != i % buckets), True)).alias(f"w{n}"),
            ]
        counted = tables[table].agg(*aggs)
        rows = [
            F.struct(F.lit(table).alias("table_name"), F.lit(id_col).alias("id_column"),
                     F.col(f"c{n}").alias("rows_checked"), F.col(f"n{n}").alias("null_bucket"),
                     F.col(f"w{n}").alias("wrong_bucket"))
            for n, (id_col, _) in enumerate(pairs)
        ]
        parts.append(counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def purchase_join_loss_audit(purchases: DataFrame, items: DataFrame, products: DataFrame, accounts: DataFrame,
                             cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Count in-window purchases by the first required lookup of the feature table that fails."""
    base = window_purchases(purchases, cfg).select(
        "purchase_id", "buyer_id", "buyer_bucket", "item_id", "item_bucket", F.col("extra_info").isNotNull().alias("_extra")
    )
    it = items.select(F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"),
                      F.col("product_id").alias("_pid"), F.col("product_bucket").alias("_pbk"), F.lit(True).alias("_item"))
    pr = products.select(F.col("product_id").alias("_ppid"), F.col("product_bucket").alias("_ppbk"),
                         "producer_id", "producer_bucket", F.lit(True).alias("_prod"))
    buyer = accounts.select(F.col("user_id").alias("_bid"), F.col("user_bucket").alias("_bbk"),
                            F.col("created_at").alias("_bcreated"), F.lit(True).alias("_buyer"))
    producer = accounts.select(F.col("user_id").alias("_oid"), F.col("user_bucket").alias("_obk"), F.lit(True).alias("_owner"))
    joined = (
        base.join(buyer, (F.col("buyer_id") == F.col("_bid")) & (F.col("buyer_bucket") == F.col("_bbk")), "left")
        .join(it, (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk")), "left")
        .join(pr, (F.col("_pid") == F.col("_ppid")) & (F.col("_pbk") == F.col("_ppbk")), "left")
        .join(producer, (F.col("producer_id") == F.col("_oid")) & (F.col("producer_bucket") == F.col("_obk")), "left")
    )
    reason = (
        F.when(F.col("_item").isNull(), "no_item")
        .when(F.col("_buyer").isNull(), "no_buyer")
        .when(F.col("_prod").isNull(), "no_product")
        .when(~F.col("_extra"), "no_extra_info")
        .when(F.col("_owner").isNull(), "no_producer")
        .when(F.col("_bcreated") < ts(cfg.cohort_since), "not_new_buyer")
        .otherwise("kept")
    )
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("purchases"))


def reached_products(purchases: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product ids that some purchase reaches through its item."""
    it = item_products(items, products).select(F.col("item_id").alias("_iid"), F.col("item_bucket").alias("_ibk"),
                                               "product_id").distinct()
    p = purchases.select("item_id", "item_bucket").distinct()
    cond = (F.col("item_id") == F.col("_iid")) & (F.col("item_bucket") == F.col("_ibk"))
    return p.join(it, cond, "inner").select("product_id").distinct()


def products_never_sold(purchases: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Products that no purchase reaches, whatever its status or date."""
    sold = reached_products(purchases, items, products).withColumnRenamed("product_id", "_sold")
    return products.join(sold, F.col("product_id") == F.col("_sold"), "left_anti").select(
        "product_id", "producer_id", "created_at"
    )

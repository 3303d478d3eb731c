"""Influence of affiliates and producers in the network of sales between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.purchases import distinct_purchases, purchase_products
from vitrine.plans.lineage import checkpointed

FOLLOWED = 0.85
PRECISION = 1e-10
SPREAD = 8


def influence(links: DataFrame, followed: float = FOLLOWED, precision: float = PRECISION) -> DataFrame:
    """Influence (node, influence) in an undirected network of distinct ``links`` (a, b, weight), a <> b.

    The PageRank of a walk that follows a link in proportion to its weight with
    chance ``followed`` and otherwise starts anew anywhere. In an undirected
    network the walk's steps have real eigenvalues, so Chebyshev's iteration
    applies: it takes some 40 rounds where plain repetition takes 140. Every round
    joins the links with their nodes' values and sums them up; a node with very
    many links is met in several parts.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    strength = both.groupBy("a").agg(F.sum("weight").alias("strength"))
    steps = checkpointed(both.join(strength, "a").select(
        "a", "b", (F.lit(followed) * F.col("weight") / F.col("strength")).alias("share"),
        F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int").alias("part")))
    nodes = checkpointed(strength.select(F.col("a").alias("node")))
    count = nodes.count()
    if not count:
        return nodes.withColumn("influence", F.lit(0.0))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    rate = followed / (1 + math.sqrt(1 - followed ** 2))
    values = nodes.withColumns({"now": F.lit(1 / count), "before": F.lit(0.0)})
    factor = 1.0
    for done in range(math.ceil(math.log(precision) / math.log(rate))):
        passed_on = steps.join(values.select(F.col("node").alias("a"), "now", parts), ["a", "part"]).groupBy(
            F.col("b").alias("node")).agg(F.sum(F.col("now") * F.col("share")).alias("received"))
        new = F.lit(factor) * (F.col("received") + (1 - followed) / count - F.col("before")) + F.col("before")
        values = checkpointed(values.join(passed_on, "node").select("node", new.alias("now"), F.col("now").alias("before")))
        factor = 1 / (1 - followed ** 2 / 2) if done == 0 else 1 / (1 - followed ** 2 * factor / 4)
    return values.select("node", F.col("now").alias("influence"))


def sales_network_influence(purchases: DataFrame, affiliations: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Affiliates and producers by their influence in the network of affiliate sales, with their purchases in each role.

    Every purchase through a known affiliation links its affiliate with the
    product's producer. Accounts that sell their own product get no link for it.
    """
    sold = distinct_purchases(purchases.where("affiliation_id IS NOT NULL").select(
        "purchase_id", "affiliation_id", "item_id", "item_bucket"))
    linked = purchase_products(sold, items, products).select("affiliation_id", "producer_id").join(
        affiliations.select("affiliation_id", "affiliate_id"), "affiliation_id").where("affiliate_id <> producer_id")
    sales = checkpointed(linked.groupBy("affiliate_id", "producer_id").agg(F.count(F.lit(1)).alias("purchases")))
    links = sales.groupBy(F.least("affiliate_id", "producer_id").alias("a"), F.greatest("affiliate_id", "producer_id").alias("b")).agg(
        F.sum("purchases").alias("weight"))
    role = lambda who, own, other: F.struct(F.col(who).alias("user_id"), own.alias("affiliate"), other.alias("producer"))
    none = F.lit(0).cast("bigint")
    roles = sales.select(F.explode(F.array(
        role("affiliate_id", F.col("purchases"), none), role("producer_id", none, F.col("purchases")))).alias("r")).groupBy(
        "r.user_id").agg(F.sum("r.affiliate").alias("affiliate_purchases"), F.sum("r.producer").alias("producer_purchases"))
    return roles.join(influence(links).withColumnRenamed("node", "user_id"), "user_id").select(
        "user_id", "affiliate_purchases", "producer_purchases", "influence")

"""Products that the same buyers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.purchases import distinct_purchases, purchase_products
from vitrine.plans.lineage import checkpointed

LEAST_BUYERS = 5
LEAST_PER_THOUSAND = 1


def products_bought_together(purchases: DataFrame, items: DataFrame, products: DataFrame, least_buyers: int = LEAST_BUYERS,
                             least_per_thousand: int = LEAST_PER_THOUSAND) -> DataFrame:
    """Rules ``antecedent -> consequent`` between products that enough buyers have all bought.

    A buyer's basket holds the distinct products of all their purchases. Sets of
    any size count as frequent from ``least_buyers`` baskets and
    ``least_per_thousand`` of all baskets on. Products that are not frequent by
    themselves are left out before baskets are put together: at most 1000 by
    ``least_per_thousand`` times the average basket's products remain, so even
    the basket of an account that bought everything stays small.
    """
    bought = checkpointed(purchase_products(distinct_purchases(
        purchases.where("buyer_id IS NOT NULL").select("purchase_id", "buyer_id", "item_id", "item_bucket")), items, products).select(
        "buyer_id", "product_id").distinct())
    baskets = bought.select("buyer_id").distinct().count()
    least = max(least_buyers, -(-baskets * least_per_thousand // 1000))
    popular = checkpointed(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least))
    own = checkpointed(bought.join(popular, "product_id").select("buyer_id", "product_id"))
    # Sets grow by one product a round, in ascending order, and only frequent ones grow on.
    held = own.select("buyer_id", F.array("product_id").alias("items"), F.col("product_id").alias("last"))
    levels = [popular.select(F.array("product_id").alias("items"), "buyers")]
    pairs = None
    while True:
        if pairs is None:
            grown = held.join(own.withColumnRenamed("product_id", "next"), "buyer_id").where("next > last")
        else:
            grown = held.join(pairs, "last").join(own.withColumnRenamed("product_id", "next"), ["buyer_id", "next"])
        grown = grown.select("buyer_id", F.array_append("items", F.col("next")).alias("items"), F.col("next").alias("last"))
        frequent = checkpointed(grown.groupBy("items").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least))
        if frequent.isEmpty():
            break
        levels.append(frequent)
        held = checkpointed(grown.join(frequent.select("items"), "items", "left_semi"))
        if pairs is None:
            pairs = frequent.select(F.col("items")[0].alias("last"), F.col("items")[1].alias("next"))
    sets = checkpointed(reduce(DataFrame.unionByName, levels))
    return sets.where(F.size("items") > 1).select("items", "buyers", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent"))).join(
        sets.toDF("antecedent", "before"), "antecedent").join(
        popular.toDF("consequent", "alone"), "consequent").select(
        "antecedent", "consequent", "buyers", (F.col("buyers") / F.col("before")).alias("confidence"),
        (F.col("buyers") / F.col("before") / (F.col("alone") / F.lit(baskets))).alias("lift"))

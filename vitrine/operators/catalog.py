"""Product catalog: category votes, category imputation, ratings, format labels and club flag.

All inputs here are the product dimension. The per-group "commonest category"
picks are map-side-combined ``min`` aggregates rather than ranked windows, so a
producer owning a large share of products never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import club_flag, first_of, format_label, presence_label


def topic_categories(products: DataFrame) -> DataFrame:
    """Distinct (category, topic) pairs seen together; a topic may pair with several categories."""
    return products.where(F.col("category").isNotNull() & F.col("topic").isNotNull()).select(
        "category", "topic"
    ).distinct()


def subcategory_category_counts(products: DataFrame) -> DataFrame:
    """Products per (subcategory, category) among fully classified products (topic, subcategory, category set)."""
    return (
        products.where(F.col("topic").isNotNull() & F.col("subcategory").isNotNull() & F.col("category").isNotNull())
        .groupBy("subcategory", "category")
        .agg(F.count("product_id").alias("products"))
    )


def producer_category_counts(products: DataFrame) -> DataFrame:
    """Product rows per (producer, category) among products with a category; NULL producer is one group."""
    return products.where(F.col("category").isNotNull()).groupBy("producer_id", "category").agg(
        F.count(F.lit(1)).alias("products")
    )


def _top_category(counts: DataFrame, key: str) -> DataFrame:
    pick = first_of([("products", "desc"), ("category", "asc")], ["category", "products"])
    return counts.groupBy(key).agg(pick.alias("t")).select(key, "t.category", "t.products")


def subcategory_top_category(products: DataFrame) -> DataFrame:
    """Commonest category of each subcategory; ties go to the smallest category text."""
    return _top_category(subcategory_category_counts(products), "subcategory")


def producer_top_category(products: DataFrame) -> DataFrame:
    """Commonest category among each producer's products; ties go to the smallest category text."""
    return _top_category(producer_category_counts(products), "producer_id")


def with_imputed_category(products: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Products with their final category: own, else topic's, else producer's commonest, else subcategory's.

    A topic paired with several categories yields one row per pairing, for every
    product of that topic. Manual overrides from the configuration win over all.
    The three lookups are built from the product dimension itself and are as
    small as its distinct topics, producers and subcategories.
    """
    tc = topic_categories(products).select(F.col("topic").alias("_t"), F.col("category").alias("_topic_cat"))
    pt = producer_top_category(products).select(F.col("producer_id").alias("_p"), F.col("category").alias("_prod_cat"))
    st = subcategory_top_category(products).select(F.col("subcategory").alias("_s"), F.col("category").alias("_sub_cat"))
    out = (
        products.join(tc, F.col("topic") == F.col("_t"), "left")
        .join(pt, F.col("producer_id") == F.col("_p"), "left")
        .join(st, F.col("subcategory") == F.col("_s"), "left")
    )
    final = F.coalesce(F.col("category"), F.col("_topic_cat"), F.col("_prod_cat"), F.col("_sub_cat"))
    if cfg.category_overrides:
        overrides = F.create_map(*[F.lit(x) for entry in cfg.category_overrides.items() for x in entry])
        final = F.coalesce(overrides[F.col("product_id")], final)
    return out.withColumn("final_category", final).drop("_t", "_topic_cat", "_p", "_prod_cat", "_s", "_sub_cat")


def impute_category(products: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Final category of each product (one row per topic pairing)."""
    return with_imputed_category(products, cfg).select("product_id", F.col("final_category").alias("category"))


def rating_columns() -> list[F.Column]:
    """Rating label, answer count and average from the product's survey record."""
    return [
        presence_label(F.col("rating.answers"), "has_rating", "no_rating").alias("has_rating"),
        F.col("rating.answers").alias("total_answers_rating"),
        F.col("rating.average").alias("avg_rating"),
    ]


def product_ratings(products: DataFrame) -> DataFrame:
    """Survey rating attributes of each product; zero answers still counts as rated."""
    return products.select("product_id", *rating_columns())


def product_catalog(products: DataFrame, cfg: StudyConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned product dimension: producer, format label, club flag, rating and final category.

    ``keep`` names extra product columns to carry (for example the buckets used by joins).
    """
    return with_imputed_category(products, cfg).select(
        "product_id", "producer_id",
        format_label("format_id", cfg.format_labels).alias("product_category"),
        club_flag(cfg).alias("is_club"),
        *rating_columns(),
        F.col("final_category").alias("category"),
        *keep,
    )


def topics_with_conflicting_categories(products: DataFrame) -> DataFrame:
    """Topics filed under two or more distinct categories, with their product count.

    Counted in two map-side-combined steps, per (topic, category) then per topic,
    instead of a distinct count grouped by topic.
    """
    per_pair = products.where(F.col("topic").isNotNull() & F.col("category").isNotNull()).groupBy(
        "topic", "category"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("categories"), F.sum("n").alias("products"))
        .where(F.col("categories") >= 2)
        .select("topic", "categories", F.col("products").cast("bigint").alias("products"))
    )

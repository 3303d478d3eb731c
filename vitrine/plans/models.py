"""Lifetime-value models for new buyers, trained and applied with Spark ML.

Both models describe each new buyer of the feature table by what was known at
the first purchase there: its BRL value, format, subscription, instalments,
payment type, the buyer's country, the producer segment at order time, the days
since the account was created, earlier purchases, and whether the buyer had a
producer sign-up or commissions by then. What they predict lies within the same
number of days after the first purchase for every buyer. Buyers are split into
training and held-out sets by a hash of their id, so the split is stable across
runs and partitions; every buyer is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.lineage import checkpointed

CATEGORICAL = ["product_category", "payment_type", "country", "segment"]
NUMERIC = ["log_first_gmv", "first_unpriced", "installments", "is_subscription", "days_to_first", "had_signup",
           "had_commission", "log_earlier_purchases"]


def described_buyers(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per new buyer: the first purchase's descriptors from the feature table, and the buyer's outcomes.

    ``outcomes`` comes from :func:`vitrine.plans.lifetime.first_purchase_outcomes`.
    The feature table can hold several rows for one purchase; the smallest value
    of each descriptor is taken.
    """
    def label(column: str) -> F.Column:
        return F.coalesce(F.min(F.upper(F.trim(column))), F.lit("unknown"))

    known = features.groupBy(F.col("purchase_id").alias("first_purchase_id")).agg(
        F.min("gmv_value_brl").alias("first_gmv_brl"),
        F.coalesce(F.min("purchase_installment_number"), F.lit(1)).cast("double").alias("installments"),
        F.max((F.col("is_subs") == "subscription").cast("double")).alias("is_subscription"),
        F.min("user_creation_datetime").alias("_created"),
        label("product_category").alias("product_category"),
        label("purchase_payment_type").alias("payment_type"),
        label("user_country").alias("country"),
        label("segment").alias("segment"),
    )
    value = F.col("first_gmv_brl").cast("double")
    return outcomes.join(known, "first_purchase_id").select(
        *[c for c in outcomes.columns if c not in ("had_signup", "had_commission")],
        "first_gmv_brl", "installments", "is_subscription", *CATEGORICAL,
        F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0))).alias("log_first_gmv"),
        value.isNull().cast("double").alias("first_unpriced"),
        F.datediff("first_order_datetime", "_created").cast("double").alias("days_to_first"),
        F.col("had_signup").cast("double").alias("had_signup"),
        F.col("had_commission").cast("double").alias("had_commission"),
        F.log1p("earlier_purchases").alias("log_earlier_purchases"),
        (F.pmod(F.xxhash64("user_buyer_id"), F.lit(5)) == 0).alias("is_holdout"),
    )


def _feature_stages() -> list:
    # One indexer over all categorical columns counts their labels in a single pass.
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features")
    return [idx, enc, vec]


def repurchase_propensity(buyers: DataFrame) -> DataFrame:
    """Fit a logistic regression of buying again within the outcomes' horizon and score every buyer."""
    # Fitting makes several passes over its input; the checkpoint keeps them from re-running the joins.
    data = checkpointed(buyers.withColumn("label", (F.col("later_purchases") > 0).cast("double")))
    model = Pipeline(stages=[*_feature_stages(), LogisticRegression(maxIter=50, regParam=0.01)]).fit(
        data.where(~F.col("is_holdout")))
    return model.transform(data).select(
        "user_buyer_id", "first_purchase_id", F.col("label").cast("int").alias("repurchased"),
        vector_to_array("probability")[1].alias("propensity"), "is_holdout",
    )


def buyer_value_forecast(buyers: DataFrame) -> DataFrame:
    """Fit gradient-boosted trees of the BRL value within the outcomes' horizon and forecast it for every buyer."""
    data = checkpointed(buyers.withColumn("label", F.col("value_brl").cast("double")))
    model = Pipeline(stages=[*_feature_stages(), GBTRegressor(maxIter=30, maxDepth=4, seed=7)]).fit(
        data.where(~F.col("is_holdout")))
    return model.transform(data).select(
        "user_buyer_id", "first_order_datetime", "first_gmv_brl", F.col("value_brl").alias("value_12m_brl"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_12m_brl"), "is_holdout",
    )

"""The lifetime-value models beat their trivial baselines on held-out buyers."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine import jobs
from vitrine.plans import models


def test_propensity_ranks_held_out_buyers_better_than_chance(spark):
    scored = jobs.repurchase_propensity_model(spark, str(data_root() / "sf0.1")).cache()
    assert scored.count() == scored.select("user_buyer_id").distinct().count()
    held = scored.where("is_holdout").withColumn("repurchased", F.col("repurchased").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="repurchased").evaluate(held)
    assert auc > 0.5
    assert held.where("propensity < 0 OR propensity > 1").count() == 0


def test_value_forecast_beats_the_training_mean_on_held_out_buyers(spark):
    out = jobs.buyer_value_forecast(spark, str(data_root() / "sf0.1")).cache()
    actual = F.col("value_12m_brl").cast("double")
    mean = out.where("NOT is_holdout").agg(F.avg(actual)).first()[0]
    r = out.where("is_holdout").agg(F.avg(F.abs(F.col("forecast_12m_brl") - actual)).alias("model"),
                                    F.avg(F.abs(F.lit(mean) - actual)).alias("base")).first()
    assert r.model < 0.9 * r.base, r


def test_propensity_finds_what_drives_repurchases(spark):
    # Made-up buyers: subscribers buy again four times in five, others once in five.
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(100))
    subscriber = F.col("id") % 2 == 0
    constants = {"first_unpriced": 0.0, "installments": 1.0, "days_to_first": 3.0, "had_signup": 0.0,
                 "had_commission": 0.0, "log_earlier_purchases": 0.0, "log_first_gmv": 4.0}
    buyers = spark.range(4000).select(
        F.col("id").alias("user_buyer_id"), F.col("id").alias("first_purchase_id"),
        subscriber.cast("double").alias("is_subscription"),
        (draw < F.when(subscriber, 80).otherwise(20)).cast("bigint").alias("later_purchases"),
        *[F.lit(v).alias(c) for c, v in constants.items()], *[F.lit("A").alias(c) for c in models.CATEGORICAL],
        (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("is_holdout"))
    held = models.repurchase_propensity(buyers).where("is_holdout").withColumn(
        "repurchased", F.col("repurchased").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="repurchased").evaluate(held)
    assert auc > 0.75, auc

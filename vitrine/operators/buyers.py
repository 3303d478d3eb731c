"""Buyer classification from account role grants and commissions, and buyers sharing transactions.

Role grants live in a list column of each account, so counting and filtering
them are array expressions on one account row: no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.config import DEFAULT, StudyConfig
from vitrine.functions import buyer_type, first_of, in_window, ts
from vitrine.operators.purchases import window_purchases


def _grants_of(role: int) -> F.Column:
    return F.filter("roles", lambda r: r["role_id"] == F.lit(role))


def role_counts(accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per account with at least one grant, the number of grants of each listed role (0 when none)."""
    return accounts.where(F.size("roles") > 0).select(
        "user_id", *[F.size(_grants_of(r)).cast("bigint").alias(f"has_{r}") for r in cfg.listed_roles]
    )


def single_role_users(accounts: DataFrame) -> DataFrame:
    """Accounts holding exactly one grant, with its role."""
    return accounts.where(F.size("roles") == 1).select(
        "user_id", F.get(F.col("roles"), 0).getField("role_id").alias("role_id")
    )


def pure_buyer_flag(cfg: StudyConfig = DEFAULT) -> F.Column:
    """True when the account's only grant is the buyer role; repeated grants disqualify."""
    return F.coalesce(
        (F.size("roles") == 1) & (F.get(F.col("roles"), 0).getField("role_id") == cfg.buyer_role), F.lit(False)
    )


def pure_buyers(accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Accounts whose only role grant is the buyer role."""
    return accounts.where(pure_buyer_flag(cfg)).select("user_id", "user_bucket", F.lit(True).alias("pure_buyer"))


def role_signups(accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per producer sign-up grant, with its time; repeated grants give repeated rows."""
    return accounts.select("user_id", F.explode(_grants_of(cfg.signup_role)).alias("g")).select(
        "user_id", F.col("g.granted_at").alias("prod_signup_datetime")
    )


def commission_earners(commissions: DataFrame) -> DataFrame:
    """Users whose lifetime producer + co-producer + affiliate commission sums above zero.

    A row with any NULL component contributes nothing. The sum is exact and
    aggregated map-side first, so a user with many rows costs one row per task.
    """
    amount = F.col("producer_value") + F.col("coproducer_value") + F.col("affiliate_value")
    return (
        commissions.groupBy("user_id")
        .agg(F.sum(amount).alias("commission_total"))
        .where(F.col("commission_total") > 0)
        .select("user_id", F.col("commission_total").cast("decimal(38,2)").alias("commission_total"),
                F.lit(True).alias("has_commission"))
    )


def buyer_role_profile(accounts: DataFrame, cfg: StudyConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per account: pure-buyer flag, producer sign-up count and sign-up times, plus ``keep`` columns.

    ``has_186`` is NULL for an account without grants; ``_signup_times`` lists
    each sign-up grant's time.
    """
    has_grants = F.size("roles") > 0
    return accounts.select(
        *keep,
        F.col("user_id").alias("_uid"),
        F.col("user_bucket").alias("_ubk"),
        pure_buyer_flag(cfg).alias("_pure"),
        F.when(has_grants, F.size(_grants_of(cfg.signup_role)).cast("bigint")).alias("has_186"),
        F.transform(_grants_of(cfg.signup_role), lambda g: g["granted_at"]).alias("_signup_times"),
    )


def account_types(accounts: DataFrame, commissions: DataFrame, cfg: StudyConfig = DEFAULT,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`buyer_role_profile` with the commission flag ``_com``, one row per account or earner, keyed ``_key``.

    Both sides hold a user once, so purchases need only one join on the buyer.
    Spark shuffles this side anew for that join, which lets adaptive execution
    split a buyer with very many purchases.
    """
    earners = commission_earners(commissions).select(F.col("user_id").alias("_comid"))
    return (
        buyer_role_profile(accounts, cfg, keep)
        .join(earners, F.col("_uid") == F.col("_comid"), "full_outer")
        .withColumn("_key", F.coalesce("_uid", "_comid"))
        .withColumn("_com", F.col("_comid").isNotNull())
        .drop("_uid", "_comid")
    )


def with_buyer_type(purchases: DataFrame, accounts: DataFrame, commissions: DataFrame,
                    cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add buyer type columns to purchases, one row per purchase; ``_signup_times`` lists the sign-up grants.

    The pure-buyer test needs the account matched by id and bucket; the sign-up
    count and commission look the buyer up by id alone. Accounts are unique per
    id, so one join on the id serves both, and the bucket test becomes a column.
    """
    return (
        purchases.join(account_types(accounts, commissions, cfg), F.col("buyer_id") == F.col("_key"), "left")
        .withColumn("pure_buyer", F.coalesce(F.col("_pure") & (F.col("buyer_bucket") == F.col("_ubk")), F.lit(False)))
        .withColumn("has_commission", F.coalesce(F.col("_com"), F.lit(False)))
        .withColumn("user_type", buyer_type("pure_buyer", "has_commission", "has_186"))
        .drop("_key", "_ubk", "_pure", "_com")
    )


def classify_buyers(purchases: DataFrame, accounts: DataFrame, commissions: DataFrame,
                    cfg: StudyConfig = DEFAULT) -> DataFrame:
    """:func:`with_buyer_type` with one row per producer sign-up grant of the buyer (or one row if none)."""
    return with_buyer_type(purchases, accounts, commissions, cfg).withColumn(
        "prod_signup_datetime", F.explode_outer("_signup_times")).drop("_signup_times")


def buyer_type_per_purchase(purchases: DataFrame, accounts: DataFrame, commissions: DataFrame,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Buyer type of each distinct in-window purchase (no cohort filter)."""
    base = window_purchases(purchases, cfg).select("purchase_id", "buyer_id", "buyer_bucket")
    return classify_buyers(base, accounts, commissions, cfg).select(
        "purchase_id", F.col("buyer_id").alias("user_buyer_id"), "user_type", "pure_buyer", "has_commission",
        "has_186", "prod_signup_datetime",
    )


def transaction_buyers(history: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (transaction, buyer, account creation time) of in-window purchase history.

    Versions are collapsed to distinct (transaction, buyer, bucket) before the
    account join, with map-side de-duplication, so repeated versions never
    travel through the join.
    """
    pairs = history.where(in_window(cfg)).select("transaction_code", "buyer_id", "buyer_bucket").distinct()
    acc = accounts.select(F.col("user_id").alias("_uid"), F.col("user_bucket").alias("_ubk"), "created_at")
    cond = (F.col("buyer_id") == F.col("_uid")) & (F.col("buyer_bucket") == F.col("_ubk"))
    return pairs.join(acc, cond, "inner").select(
        F.col("transaction_code").alias("purchase_transaction"),
        F.col("buyer_id").alias("user_buyer_id"),
        F.col("created_at").alias("user_creation_datetime"),
    )


def rank_transaction_buyers(buyers: DataFrame, slots: int) -> DataFrame:
    """Number each transaction's buyers, oldest account first (NULL last, ties by smaller id), keeping ``slots``.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so a transaction with very many buyers sends at most ``slots``
    rows per map task.
    """
    w = Window.partitionBy("purchase_transaction").orderBy(
        F.col("user_creation_datetime").asc_nulls_last(), F.col("user_buyer_id").asc_nulls_last()
    )
    return buyers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= slots)


def pivot_slots(ranked: DataFrame, slots: int, key: str = "purchase_transaction") -> DataFrame:
    """Turn ranks 1..slots into columns ``userN_date`` and ``userN``; missing ranks are NULL."""
    dates = [F.max(F.when(F.col("rank") == i, F.col("user_creation_datetime"))).alias(f"user{i}_date")
             for i in range(1, slots + 1)]
    ids = [F.max(F.when(F.col("rank") == i, F.col("user_buyer_id"))).alias(f"user{i}") for i in range(1, slots + 1)]
    return ranked.groupBy(key).agg(*dates, *ids)


def transaction_buyer_slots(history: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT,
                            slots: int | None = None) -> DataFrame:
    """Per in-window transaction, its oldest buyer accounts and their creation times as columns."""
    n = cfg.buyer_slots if slots is None else slots
    return pivot_slots(rank_transaction_buyers(transaction_buyers(history, accounts, cfg), n), n)


def shared_transactions(history: DataFrame, accounts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """In-window transactions listing two or more distinct buyer accounts."""
    first = first_of([("user_creation_datetime", "asc_nulls_last"), ("user_buyer_id", "asc")], ["user_buyer_id"])
    return (
        transaction_buyers(history, accounts, cfg)
        .groupBy("purchase_transaction")
        .agg(F.count(F.lit(1)).alias("buyer_count"), first.alias("_first"),
             F.max("user_creation_datetime").alias("newest_created_at"))
        .where(F.col("buyer_count") >= 2)
        .select("purchase_transaction", "buyer_count", F.col("_first.user_buyer_id").alias("first_buyer"),
                "newest_created_at")
    )


def first_purchase_per_buyer(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each buyer's first purchase and the days from account creation to it.

    After de-duplicating copies, the per-buyer pick is a map-side-combined
    ``min`` over (time, id), so the shared guest account, however many
    purchases it holds, reaches the final aggregation as one row per task.
    """
    base = distinct_purchases_nonnull_buyer(purchases)
    first = first_of([("ordered_at", "asc_nulls_last"), ("purchase_id", "asc")],
                     ["purchase_id", "ordered_at", "order_date", "buyer_bucket"])
    per_buyer = base.groupBy("buyer_id").agg(first.alias("f"), F.count(F.lit(1)).alias("purchases"))
    acc = accounts.select(F.col("user_id").alias("_uid"), F.col("user_bucket").alias("_ubk"), "created_date")
    cond = (F.col("buyer_id") == F.col("_uid")) & (F.col("f.buyer_bucket") == F.col("_ubk"))
    return per_buyer.join(acc, cond, "left").select(
        "buyer_id",
        F.col("f.purchase_id").alias("first_purchase_id"),
        F.col("f.ordered_at").alias("first_order_datetime"),
        "purchases",
        F.datediff(F.col("f.order_date"), F.col("created_date")).alias("days_to_first_purchase"),
    )


def distinct_purchases_nonnull_buyer(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("buyer_id").isNotNull()).select(
        "purchase_id", "buyer_id", "buyer_bucket", "ordered_at", "order_date"
    ).dropDuplicates(["purchase_id"])


def with_older_accounts(cohort: DataFrame, attached: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs of a new buyer and an account from before the cohort start that share a transaction.

    ``cohort`` holds new buyers' purchases and ``attached`` the buyers of each
    transaction (:func:`transaction_buyers`). Both are reduced to distinct
    (transaction, account) rows first, so repeated purchases and versions don't
    multiply in the join.
    """
    new = cohort.groupBy(F.col("transaction_code").alias("purchase_transaction"), "buyer_id").agg(
        F.min("ordered_at").alias("_first"))
    older = attached.where(F.col("user_creation_datetime") < ts(cfg.cohort_since)).select(
        "purchase_transaction", F.col("user_buyer_id").alias("older_user_id"),
        F.col("user_creation_datetime").alias("older_creation_datetime"))
    return new.join(older, "purchase_transaction").groupBy(
        F.col("buyer_id").alias("user_buyer_id"), "older_user_id", "older_creation_datetime").agg(
        F.count("purchase_transaction").alias("shared_transactions"), F.min("_first").alias("first_shared_order"))

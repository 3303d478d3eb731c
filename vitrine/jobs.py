"""Published tables, one function each, taking a Spark session and the folder holding the tables.

Each function loads the tables it reads (lazily, with their declared schemas)
and returns the result as a lazy DataFrame; nothing is collected. Writing the
result is left to the caller (``df.write``), except for jobs whose purpose is to
maintain a stored table (ingest, merges and streams), which write under the
session's shared checkpoint folder and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.config import DEFAULT
from vitrine.operators import (audits, baskets, buyers, catalog, engagement, history, influence, purchases, revenue, segments,
                               sketches)
from vitrine.plans import extracts, features, lifetime, reports
from vitrine.sources import load_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


# Flagship and extracts.

def purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of in-window purchases by new buyers."""
    return features.purchase_features(*_t(spark, tables_dir, "purchases", "product_items", "products", "accounts",
                                          "commissions", "coupons", "exchange_rates", "subscriptions",
                                          "segment_history"), DEFAULT)


def features_with_buyer_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table plus the first four buyer accounts of each purchase's transaction."""
    hist, acc = _t(spark, tables_dir, "purchase_history", "accounts")
    return features.features_with_buyer_slots(purchase_features(spark, tables_dir), hist, acc, DEFAULT)


def first_purchase_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest purchase of each product."""
    return extracts.first_purchase_per_product(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def transaction_buyer_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six oldest buyer accounts per in-window transaction, as columns."""
    return buyers.transaction_buyer_slots(*_t(spark, tables_dir, "purchase_history", "accounts"), DEFAULT)


def order_bump_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout attributes of new buyers' in-window purchases."""
    return purchases.order_bump_extract(*_t(spark, tables_dir, "purchases", "accounts"), DEFAULT)


# Buyers.

def role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.role_counts(*_t(spark, tables_dir, "accounts"))


def single_role_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.single_role_users(*_t(spark, tables_dir, "accounts"))


def pure_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.pure_buyers(*_t(spark, tables_dir, "accounts"))


def commission_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.commission_earners(*_t(spark, tables_dir, "commissions"))


def role_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.role_signups(*_t(spark, tables_dir, "accounts"))


def buyer_type_per_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.buyer_type_per_purchase(*_t(spark, tables_dir, "purchases", "accounts", "commissions"))


def transaction_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.transaction_buyers(*_t(spark, tables_dir, "purchase_history", "accounts"))


def shared_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.shared_transactions(*_t(spark, tables_dir, "purchase_history", "accounts"))


def first_purchase_per_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.first_purchase_per_buyer(*_t(spark, tables_dir, "purchases", "accounts"))


# Purchases.

def cohort_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.cohort_purchases(*_t(spark, tables_dir, "purchases", "accounts")).drop(
        "user_creation_date", "order_date")


def accounts_created_after_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.accounts_created_after_order(*_t(spark, tables_dir, "purchases", "accounts"))


def purchase_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, i, pr = _t(spark, tables_dir, "purchases", "product_items", "products")
    base = purchases.distinct_purchases(p.select("purchase_id", "item_id", "item_bucket"))
    return purchases.purchase_products(base, i, pr).select(
        "purchase_id", "item_id", "product_id", "producer_id", "subscription_id")


def purchase_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.purchase_recurrence(*_t(spark, tables_dir, "purchases"))


def buyer_producer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer country and creation time and producer office of each in-window purchase."""
    from pyspark.sql import functions as F

    p, i, pr, acc = _t(spark, tables_dir, "purchases", "product_items", "products", "accounts")
    base = purchases.window_purchases(p.select("purchase_id", "buyer_id", "buyer_bucket", "item_id", "item_bucket",
                                               "released_at", "ordered_at"))
    resolved = purchases.purchase_products(base, i, pr)
    b = acc.select(F.col("user_id").alias("_bid"), F.col("user_bucket").alias("_bbk"),
                   F.col("country").alias("user_country"), F.col("created_at").alias("user_creation_datetime"),
                   F.col("created_date").alias("user_creation_date"))
    o = acc.select(F.col("user_id").alias("_oid"), F.col("user_bucket").alias("_obk"),
                   F.col("office").alias("user_office_name"))
    return (
        resolved.join(b, (F.col("buyer_id") == F.col("_bid")) & (F.col("buyer_bucket") == F.col("_bbk")), "inner")
        .join(o, (F.col("producer_id") == F.col("_oid")) & (F.col("producer_bucket") == F.col("_obk")), "inner")
        .select("purchase_id", "user_country", "user_creation_datetime", "user_creation_date", "user_office_name")
    )


# Catalog.

def topic_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.topic_categories(*_t(spark, tables_dir, "products"))


def subcategory_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.subcategory_category_counts(*_t(spark, tables_dir, "products"))


def producer_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.producer_category_counts(*_t(spark, tables_dir, "products"))


def subcategory_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.subcategory_top_category(*_t(spark, tables_dir, "products"))


def producer_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.producer_top_category(*_t(spark, tables_dir, "products"))


def impute_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.impute_category(*_t(spark, tables_dir, "products"))


def product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_ratings(*_t(spark, tables_dir, "products"))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_catalog(*_t(spark, tables_dir, "products"))


def topics_with_conflicting_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.topics_with_conflicting_categories(*_t(spark, tables_dir, "products"))


# Money.

def purchase_gross_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.purchase_gross_amount(*_t(spark, tables_dir, "purchases"))


def purchase_gmv_brl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.purchase_gmv_brl(*_t(spark, tables_dir, "purchases", "exchange_rates"))


def missing_exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.missing_exchange_rates(*_t(spark, tables_dir, "purchases", "exchange_rates"))


def unpriced_gmv_at_last_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases without an exchange rate on their release day, priced at the latest earlier one."""
    return revenue.unpriced_gmv_at_last_rate(*_t(spark, tables_dir, "purchases", "exchange_rates"))


def exchange_rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.exchange_rate_conflicts(*_t(spark, tables_dir, "exchange_rates"))


def purchase_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.purchase_subscriptions(*_t(spark, tables_dir, "purchases", "product_items", "subscriptions"))


def subscription_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.subscription_feature_rows(*_t(spark, tables_dir, "purchases", "product_items", "subscriptions"))


def purchase_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.purchase_coupons(*_t(spark, tables_dir, "purchases", "coupons"))


# Segments.

def segment_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from vitrine.functions import month_key

    p, i, pr, seg = _t(spark, tables_dir, "purchases", "product_items", "products", "segment_history")
    base = purchases.window_purchases(p.select("purchase_id", "item_id", "item_bucket", "order_date", "released_at",
                                               "ordered_at"))
    return segments.with_segment_at_order(purchases.purchase_products(base, i, pr), seg).select(
        "purchase_id", "producer_id", month_key("order_date").alias("order_month"), F.col("segment"))


def segment_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_current(*_t(spark, tables_dir, "products", "segment_history"))


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_transitions(*_t(spark, tables_dir, "segment_history"))


# Events and courses.

def purchase_device_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.purchase_device_events(*_t(spark, tables_dir, "customer_events", "purchases"))


def purchase_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.purchase_devices(*_t(spark, tables_dir, "customer_events", "purchases"))


def purchase_device_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.purchase_device_origin(*_t(spark, tables_dir, "purchases", "customer_events"))


def device_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.device_share_by_month(*_t(spark, tables_dir, "customer_events"))


def event_arrival_delay_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.event_arrival_delay_by_day(*_t(spark, tables_dir, "customer_events"))


def course_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.course_progress(*_t(spark, tables_dir, "enrollments"))


def checkout_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout events grouped into sessions, and which of them end in a purchase."""
    return engagement.checkout_sessions(*_t(spark, tables_dir, "customer_events"))


def course_completion_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.course_completion_by_product(*_t(spark, tables_dir, "enrollments"))


# History.

def purchase_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.purchase_current_state(*_t(spark, tables_dir, "purchase_history"))


def purchase_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.purchase_status_transitions(*_t(spark, tables_dir, "purchase_history"))


def affiliated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose affiliation is in the affiliation table."""
    rows, affiliations = _t(spark, tables_dir, "purchases", "affiliations")
    columns = ["purchase_id", "affiliation_id", "buyer_id", "transaction_code", "ordered_at", "status"]
    return purchases.affiliated_purchases(purchases.distinct_purchases(rows.select(*columns)), affiliations)


def new_buyers_with_older_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New buyers who are probably old customers: an older account is on the same transaction."""
    rows, versions, accounts = _t(spark, tables_dir, "purchases", "purchase_history", "accounts")
    cohort = purchases.new_buyer_cohort(purchases.window_purchases(rows), accounts)
    return buyers.with_older_accounts(cohort, buyers.transaction_buyers(versions, accounts))


def purchase_history_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the purchase table and purchase history disagree."""
    return history.purchase_history_reconciliation(*_t(spark, tables_dir, "purchases", "purchase_history"))


def course_access_after_refund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers who used a course after its money had gone back."""
    return history.course_access_after_refund(*_t(spark, tables_dir, "enrollments", "purchases", "purchase_history",
                                                  "product_items", "products"))


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.linked_account_groups(*_t(spark, tables_dir, "purchase_history"))


# Audits.

def dangling_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dangling_reference_audit(*_t(spark, tables_dir, "purchases", "product_items", "products", "accounts",
                                               "coupons", "subscriptions"))


def key_bucket_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["purchases", "purchase_history", "product_items", "products", "accounts", "coupons", "segment_history"]
    return audits.key_bucket_audit(dict(zip(names, _t(spark, tables_dir, *names))))


def purchase_join_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.purchase_join_loss_audit(*_t(spark, tables_dir, "purchases", "product_items", "products", "accounts"))


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.products_never_sold(*_t(spark, tables_dir, "purchases", "product_items", "products"))


# Reports.

def gmv_by_month_and_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gmv_by_month_and_format(*_t(spark, tables_dir, "purchases", "product_items", "products",
                                               "exchange_rates"))


def gmv_by_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gmv_by_segment_month(*_t(spark, tables_dir, "purchases", "product_items", "products",
                                            "segment_history", "exchange_rates"))


def buyer_type_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_type_mix_by_month(*_t(spark, tables_dir, "purchases", "accounts", "commissions"))


def top_producers_by_gmv_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_producers_by_gmv_per_month(*_t(spark, tables_dir, "purchases", "product_items", "products",
                                                      "exchange_rates"))


def new_buyer_repurchase_by_cohort_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_buyer_repurchase_by_cohort_month(*_t(spark, tables_dir, "purchases", "accounts"))


def buyer_window_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_window_value(*_t(spark, tables_dir, "purchases", "accounts", "exchange_rates"))


def cohort_value_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active buyers, purchases and accumulated BRL GMV per first-order cohort and months since."""
    return reports.cohort_value_curve(*_t(spark, tables_dir, "purchases", "accounts", "exchange_rates"))


def time_to_second_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New buyers who buy again and the days until their second purchase, per first-order cohort month."""
    return reports.time_to_second_purchase(*_t(spark, tables_dir, "purchases", "accounts"))


def second_purchase_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New buyers by format of their first purchase and where their second purchase went."""
    return reports.second_purchase_destination(*_t(spark, tables_dir, "purchases", "product_items", "products",
                                                   "accounts"))


def producer_buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New buyers acquired per producer and how many bought from that producer again."""
    return reports.producer_buyer_retention(*_t(spark, tables_dir, "purchases", "product_items", "products",
                                                "accounts"))


def coupon_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.coupon_usage_summary(*_t(spark, tables_dir, "purchases", "coupons"))


def subscription_churn_by_start_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subscription_churn_by_start_month(*_t(spark, tables_dir, "subscriptions"))


def order_bump_attach_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_bump_attach_rate_by_month(*_t(spark, tables_dir, "purchases"))


def refund_rate_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_rate_by_format(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def producer_first_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.producer_first_sale(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def active_subscriptions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_subscriptions_by_month(*_t(spark, tables_dir, "subscriptions"))


def subscription_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subscriptions still running at each month of age, per billing period."""
    return reports.subscription_survival(*_t(spark, tables_dir, "subscriptions"))


def new_buyer_country_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_buyer_country_mix(*_t(spark, tables_dir, "purchases", "accounts"))


# Bounded-error summaries.

def approx_distinct_buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_buyers_per_product(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def gross_amount_quantiles_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.gross_amount_quantiles_by_format(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def heavy_hitter_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products_by_month(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def affiliate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per affiliate, what their affiliations sold in the window and how many new buyers they brought."""
    return lifetime.affiliate_sales(*_t(spark, tables_dir, "purchases", "affiliations", "accounts", "exchange_rates"))


def subscription_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription, the released purchases billed to it and their BRL value."""
    return lifetime.subscription_revenue(
        *_t(spark, tables_dir, "subscriptions", "purchases", "product_items", "exchange_rates"))


def first_purchase_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new buyer, what was known at the first purchase and what the buyer did within a year."""
    return lifetime.first_purchase_outcomes(purchase_features(spark, tables_dir), *_t(
        spark, tables_dir, "purchases", "accounts", "commissions", "exchange_rates"))


def ltv_by_first_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product formats bring buyers who return and spend, with 95 % intervals."""
    return lifetime.ltv_by_first_format(first_purchase_outcomes(spark, tables_dir), *_t(spark, tables_dir, "products"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between products that the same buyers buy, for what to offer next."""
    return baskets.products_bought_together(*_t(spark, tables_dir, "purchases", "product_items", "products"))


def sales_network_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affiliates and producers by their influence in the network of sales between them."""
    return influence.sales_network_influence(*_t(spark, tables_dir, "purchases", "affiliations", "product_items", "products"))


# Maintained tables and streams. Each run writes under a fresh folder of the session's shared
# checkpoint folder and returns the table it published.

def ingest_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, de-duplicated purchases partitioned by order month; unplaceable rows quarantined."""
    from vitrine.plans.lineage import run_dir
    from vitrine.plans.maintenance import ingest_purchases as ingest

    return ingest(spark, tables_dir, run_dir(spark, "ingest_purchases"))


def purchase_features_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table built up to the last month of the window, then refreshed for the newly released days."""
    from vitrine.plans.features import FEATURE_COLUMNS
    from vitrine.plans.lineage import run_dir
    from vitrine.plans.maintenance import refresh_purchase_features

    target = f"{run_dir(spark, 'purchase_features_incremental')}/features"
    refresh_purchase_features(spark, tables_dir, target, until="2022-06-01")
    return refresh_purchase_features(spark, tables_dir, target).select(*FEATURE_COLUMNS)


def _stream_to_table(spark: SparkSession, tables_dir: str, job, columns: list[str],
                     key: list[str] | None = None) -> DataFrame:
    """Run ``job`` over all files present; with ``key`` its output holds totals, of which the newest per key count."""
    from vitrine.plans.lineage import run_dir
    from vitrine.streaming.streams import latest_rows, read_output

    root = run_dir(spark, job.__name__)
    job(spark, tables_dir, f"{root}/output", f"{root}/checkpoint", available_now=True).awaitTermination()
    if key:
        return latest_rows(spark, f"{root}/output", key).select(*columns)
    return read_output(spark, f"{root}/output", columns)


def purchase_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current purchase state maintained by the streaming job over the purchase-history feed."""
    from vitrine.operators.history import STATE_COLUMNS
    from vitrine.streaming import streams

    return _stream_to_table(spark, tables_dir, streams.purchase_state_stream, STATE_COLUMNS)


def events_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout events stored once each by the streaming ingest."""
    from vitrine.sources import SCHEMAS
    from vitrine.streaming import streams

    return _stream_to_table(spark, tables_dir, streams.events_dedup_stream,
                            SCHEMAS["customer_events"].names)


def purchase_events_per_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events and transactions per hour and device, maintained by the streaming job."""
    from vitrine.streaming import streams

    return _stream_to_table(spark, tables_dir, streams.purchase_events_per_hour_stream,
                            ["hour_start", "device", "events", "transactions"], key=["hour_start", "device"])


def gmv_by_release_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, BRL GMV and unpriced purchases per release day, maintained by the streaming job."""
    from vitrine.streaming import streams

    return _stream_to_table(spark, tables_dir, streams.gmv_by_release_day_stream,
                            ["release_date", "purchases", "gmv_brl", "unpriced"], key=["release_date"])


def shared_transaction_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for transactions with two or more buyers, maintained by the streaming job."""
    from vitrine.streaming import streams

    return _stream_to_table(spark, tables_dir, streams.shared_transaction_alerts_stream,
                            ["purchase_transaction", "buyer_count", "first_seen_at"], key=["purchase_transaction"])


def purchase_device_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase-event rows of in-window transactions, maintained by the streaming job."""
    from vitrine.streaming import streams

    return _stream_to_table(spark, tables_dir, streams.purchase_device_events_stream,
                            ["origin_datetime", "purchase_transaction", "device"])


def purchase_tracking_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with the checkout event that tracked them, matched by the streaming job as both arrive."""
    from vitrine.plans.lineage import run_dir
    from vitrine.streaming import streams

    root = run_dir(spark, "purchase_tracking_stream")
    streams.purchase_tracking_stream(spark, tables_dir, f"{root}/output", f"{root}/checkpoint").awaitTermination()
    return streams.tracked_purchases(spark, f"{root}/output")


def missed_payments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions whose next payment did not come in time, from payment dates kept by the streaming job."""
    from vitrine.plans.lineage import run_dir
    from vitrine.streaming import streams

    root = run_dir(spark, "missed_payments_stream")
    streams.missed_payments_stream(spark, tables_dir, f"{root}/output", f"{root}/checkpoint").awaitTermination()
    return streams.missed_payments(spark, f"{root}/output", *_t(spark, tables_dir, "subscriptions"))


# Lifetime-value models.

def _described_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vitrine.plans.lineage import checkpointed
    from vitrine.plans.models import described_buyers

    table = checkpointed(purchase_features(spark, tables_dir))
    outcomes = lifetime.first_purchase_outcomes(table, *_t(
        spark, tables_dir, "purchases", "accounts", "commissions", "exchange_rates"))
    return described_buyers(table, outcomes)


def repurchase_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each new buyer buys again within a year, from a model fitted on the non-held-out buyers."""
    from vitrine.plans.models import repurchase_propensity

    return repurchase_propensity(_described_buyers(spark, tables_dir))


def buyer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month BRL value of each new buyer: actual and forecast from the first purchase."""
    from vitrine.plans.models import buyer_value_forecast as forecast

    return forecast(_described_buyers(spark, tables_dir))

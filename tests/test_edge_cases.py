"""Hand-built edge cases for the rules that are easy to get subtly wrong."""

from __future__ import annotations

from collections import Counter

from tests.build import d, m, role, t, table
from vitrine.operators import buyers, catalog, engagement, purchases, revenue, segments
from vitrine.plans import extracts, reports

IN = "2021-08-01 10:00:00"


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_window_ends_at_midnight_and_needs_both_times(spark):
    p = table(spark, "purchases", [
        {"purchase_id": 1, "ordered_at": t(IN), "released_at": t("2022-06-30 00:00:00")},
        {"purchase_id": 2, "ordered_at": t(IN), "released_at": t("2022-06-30 00:00:01")},
        {"purchase_id": 3, "ordered_at": t(IN), "released_at": None},
        {"purchase_id": 4, "ordered_at": t("2021-06-30 12:00:00"), "released_at": t("2021-07-02 00:00:00")},
        {"purchase_id": 5, "ordered_at": None, "released_at": t(IN)},
        {"purchase_id": 6, "ordered_at": t("2021-07-01 00:00:00"), "released_at": t("2021-07-01 00:00:00")},
    ])
    assert sorted(r.purchase_id for r in purchases.window_purchases(p).collect()) == [1, 6]


def test_cohort_starts_at_the_exact_instant(spark):
    p = table(spark, "purchases", [
        {"purchase_id": i, "buyer_id": i, "buyer_bucket": i % 10, "ordered_at": t(IN), "released_at": t(IN),
         "order_date": d("2021-08-01")} for i in (1, 2, 3)])
    a = table(spark, "accounts", [
        {"user_id": 1, "user_bucket": 1, "created_at": t("2021-07-01 00:00:00")},
        {"user_id": 2, "user_bucket": 2, "created_at": t("2021-06-30 23:59:59")},
        {"user_id": 3, "user_bucket": 3, "created_at": t("2023-01-01 00:00:00")},
    ])
    assert sorted(r.purchase_id for r in purchases.cohort_purchases(p, a).collect()) == [1, 3]


def test_first_purchase_ties_and_null_times(spark):
    p = table(spark, "purchases", [
        {"purchase_id": 7, "item_id": 1, "item_bucket": 1, "ordered_at": t(IN)},
        {"purchase_id": 5, "item_id": 1, "item_bucket": 1, "ordered_at": t(IN), "status": "refunded"},
        {"purchase_id": 5, "item_id": 1, "item_bucket": 1, "ordered_at": t(IN), "status": "refunded"},
        {"purchase_id": 3, "item_id": 1, "item_bucket": 1, "ordered_at": None},
        {"purchase_id": 9, "item_id": 2, "item_bucket": 2, "ordered_at": None},
    ])
    i = table(spark, "product_items", [
        {"item_id": 1, "item_bucket": 1, "product_id": 10, "product_bucket": 0},
        {"item_id": 2, "item_bucket": 2, "product_id": 20, "product_bucket": 0},
    ])
    pr = table(spark, "products", [{"product_id": 10, "product_bucket": 0}, {"product_id": 20, "product_bucket": 0}])
    got = rows(extracts.first_purchase_per_product(p, i, pr), "product_id", "purchase_id", "purchase_order_datetime")
    assert got == Counter({(10, 5, t(IN)): 1, (20, 9, None): 1})


def test_bucket_mismatch_defeats_a_join(spark):
    p = table(spark, "purchases", [{"purchase_id": 1, "item_id": 1, "item_bucket": 1},
                                   {"purchase_id": 2, "item_id": 2, "item_bucket": 5},
                                   {"purchase_id": 3, "item_id": 3, "item_bucket": None}])
    i = table(spark, "product_items", [{"item_id": k, "item_bucket": k, "product_id": 10, "product_bucket": 0}
                                       for k in (1, 2)] + [{"item_id": 3, "item_bucket": None, "product_id": 10,
                                                            "product_bucket": 0}])
    pr = table(spark, "products", [{"product_id": 10, "product_bucket": 0}])
    assert [r.purchase_id for r in purchases.purchase_products(p, i, pr).collect()] == [1]


def test_coupon_labels(spark):
    p = table(spark, "purchases", [
        {"purchase_id": 1, "extra_info": None},
        {"purchase_id": 2, "extra_info": {"coupon_id": 99, "coupon_bucket": 9}},
        {"purchase_id": 3, "extra_info": {"coupon_id": 5, "coupon_bucket": 5}},
        {"purchase_id": 4, "extra_info": {"coupon_id": None, "coupon_bucket": None}},
    ])
    c = table(spark, "coupons", [{"coupon_id": 5, "coupon_bucket": 5, "discount_value": m(0)}])
    got = rows(revenue.purchase_coupons(p, c), "purchase_id", "has_coupon", "coupon_discount_value")
    assert got == Counter({(2, "no_coupon", None): 1, (3, "has_coupon", m("0.00")): 1, (4, "no_coupon", None): 1})


def test_pure_buyer_means_one_buyer_grant(spark):
    a = table(spark, "accounts", [
        {"user_id": 1, "roles": [role(1)]}, {"user_id": 2, "roles": [role(1), role(1)]},
        {"user_id": 3, "roles": [role(2)]}, {"user_id": 4, "roles": [role(1), role(2)]},
        {"user_id": 5, "roles": []}, {"user_id": 6, "roles": None},
    ])
    assert [r.user_id for r in buyers.pure_buyers(a).collect()] == [1]
    assert sorted(r.user_id for r in buyers.single_role_users(a).collect()) == [1, 3]
    counts = {r.user_id: r for r in buyers.role_counts(a).collect()}
    assert set(counts) == {1, 2, 3, 4} and counts[2].has_1 == 2 and counts[4].has_144 == 0


def test_buyer_type_rules(spark):
    grants = {1: [role(1)], 2: [role(1), role(2)], 3: None, 4: [role(1), role(186)], 5: [role(1), role(2)],
              6: None, 7: [role(1), role(186), role(186, "2021-02-01 00:00:00")]}
    a = table(spark, "accounts", [{"user_id": k, "user_bucket": k % 10, "roles": v} for k, v in grants.items()])
    c = table(spark, "commissions", [{"user_id": k, "producer_value": m(1), "coproducer_value": m(1),
                                      "affiliate_value": m(1)} for k in (1, 2, 3)])
    p = table(spark, "purchases", [{"purchase_id": 100 + k, "buyer_id": k, "buyer_bucket": k % 10,
                                    "ordered_at": t(IN), "released_at": t(IN)} for k in grants])
    got = rows(buyers.buyer_type_per_purchase(p, a, c), "user_buyer_id", "user_type")
    assert got == Counter({(1, "pure_buyer"): 1, (2, "buyer_with_sales"): 1, (3, "buyer_with_sales"): 1,
                           (4, "buyer_signup_no_sales"): 1, (5, "pure_buyer"): 1, (6, None): 1, (7, None): 2})


def test_commission_rows_with_a_null_part_drop_out(spark):
    c = table(spark, "commissions", [
        {"user_id": 1, "producer_value": m(10), "coproducer_value": m(5), "affiliate_value": None},
        {"user_id": 1, "producer_value": m(1), "coproducer_value": m(1), "affiliate_value": m(1)},
        {"user_id": 2, "producer_value": m(0), "coproducer_value": m(0), "affiliate_value": m(0)},
        {"user_id": 3, "producer_value": m(-5), "coproducer_value": m(1), "affiliate_value": m(1)},
        {"user_id": 4, "producer_value": None, "coproducer_value": m(1), "affiliate_value": m(1)},
    ])
    assert rows(buyers.commission_earners(c), "user_id", "commission_total") == Counter({(1, m("3.00")): 1})


def test_category_imputation_order_and_topic_fan_out(spark):
    base = {"producer_id": 1, "producer_bucket": 1}
    pr = table(spark, "products", [
        {"product_id": 1, **base, "topic": "t1", "category": "A", "subcategory": "s"},
        {"product_id": 2, **base, "topic": "t1", "category": "B", "subcategory": "s"},
        {"product_id": 3, **base, "topic": "t1", "category": None, "subcategory": "s"},
        {"product_id": 4, "producer_id": 2, "topic": None, "category": None, "subcategory": "s"},
        {"product_id": 5, "producer_id": None, "topic": None, "category": None, "subcategory": None},
    ])
    got = rows(catalog.impute_category(pr), "product_id", "category")
    assert got == Counter({(1, "A"): 2, (2, "B"): 2, (3, "A"): 1, (3, "B"): 1, (4, "A"): 1, (5, None): 1})


def test_the_two_category_votes_differ(spark):
    pr = table(spark, "products", [
        {"product_id": 1, "producer_id": 1, "subcategory": "s", "topic": None, "category": "B"},
        {"product_id": 2, "producer_id": 1, "subcategory": "s", "topic": None, "category": "B"},
        {"product_id": 3, "producer_id": 1, "subcategory": "s", "topic": "x", "category": "A"},
    ])
    assert rows(catalog.subcategory_top_category(pr), "subcategory", "category") == Counter({("s", "A"): 1})
    assert rows(catalog.producer_top_category(pr), "producer_id", "category") == Counter({(1, "B"): 1})


def test_format_club_and_rating_labels(spark):
    pr = table(spark, "products", [
        {"product_id": 1, "format_id": 13, "activation_form": 4, "distribution_form": 2, "rating": {"answers": 0, "average": None}},
        {"product_id": 2, "format_id": 14, "rating": {"answers": None, "average": 4.0}},
        {"product_id": 3, "format_id": None, "rating": None},
        {"product_id": 4, "format_id": 8, "activation_form": 4, "distribution_form": 2},
        {"product_id": 5, "format_id": 8, "activation_form": 4, "distribution_form": None},
    ])
    got = rows(catalog.product_catalog(pr), "product_id", "product_category", "is_club", "has_rating")
    assert got == Counter({(1, "Bundle", "not_club", "has_rating"): 1, (2, None, "not_club", "no_rating"): 1,
                           (3, None, "not_club", "no_rating"): 1,
                           (4, "Online Courses, Members Site, Signature Services", "club", "no_rating"): 1,
                           (5, "Online Courses, Members Site, Signature Services", "not_club", "no_rating"): 1})


def test_gross_amount_and_brl_conversion(spark):
    costs = {"vat": m(10), "interest": None}
    day = d("2021-08-02")
    p = table(spark, "purchases", [
        {"purchase_id": 1, "total_value": m(120), "base_value": m(100), "costs": costs},
        {"purchase_id": 2, "total_value": m(0), "base_value": m(100), "costs": costs},
        {"purchase_id": 3, "total_value": None, "base_value": m(100), "costs": costs},
    ])
    assert rows(revenue.purchase_gross_amount(p), "purchase_id", "gross_amount") == Counter(
        {(1, m("120.00")): 1, (2, m("0.00")): 1, (3, m("110.00")): 1})
    base = {"ordered_at": t(IN), "released_at": t("2021-08-02 10:00:00"), "release_date": day, "base_value": m(110)}
    p = table(spark, "purchases", [
        {"purchase_id": 1, "currency": "BRL", **base}, {"purchase_id": 2, "currency": "USD", **base},
        {"purchase_id": 3, "currency": "EUR", **base}, {"purchase_id": 4, "currency": None, **base},
        {"purchase_id": 5, "currency": "usd", **base},
    ])
    r = table(spark, "exchange_rates", [
        {"rate_date": day, "from_currency": "USD", "to_currency": "BRL", "rate": m("5.25")},
        {"rate_date": day, "from_currency": "USD", "to_currency": "BRL", "rate": m("5.25")},
        {"rate_date": d("2021-08-01"), "from_currency": "EUR", "to_currency": "BRL", "rate": m("6")},
    ])
    got = {k: v for k, v in rows(revenue.purchase_gmv_brl(p, r), "purchase_id", "gmv_value_brl")}
    assert got == {1: m("110.00000000"), 2: m("577.50000000"), 3: None, 4: None, 5: None}


def test_subscription_labels_and_feature_rows(spark):
    p = table(spark, "purchases", [{"purchase_id": k, "item_id": k, "item_bucket": k} for k in (1, 2, 3)])
    i = table(spark, "product_items", [
        {"item_id": 1, "item_bucket": 1, "subscription_id": 11, "subscription_bucket": 1},
        {"item_id": 2, "item_bucket": 2, "subscription_id": 99, "subscription_bucket": 9},
        {"item_id": 3, "item_bucket": 3, "subscription_id": 12, "subscription_bucket": 2},
    ])
    s = table(spark, "subscriptions", [
        {"subscription_id": 11, "plan_id": None, "features": ["a", "b"], "started_at": t(IN)},
        {"subscription_id": 12, "plan_id": 7, "features": [], "started_at": t(IN)},
    ])
    got = rows(revenue.purchase_subscriptions(p, i, s), "purchase_id", "subscription_id", "is_subs")
    assert got == Counter({(1, 11, "single-payment"): 1, (2, None, "single-payment"): 1, (3, 12, "subscription"): 1})
    got = rows(revenue.subscription_feature_rows(p, i, s), "purchase_id", "subscription_feature_type")
    assert got == Counter({(1, "a"): 1, (1, "b"): 1, (2, None): 1, (3, None): 1})


def test_segment_at_order_is_the_exact_month(spark):
    p = table(spark, "purchases", [{"purchase_id": 1, "order_date": d("2021-08-31")}]).select(
        "purchase_id", "order_date")
    df = p.selectExpr("purchase_id", "order_date", "CAST(1 AS BIGINT) AS producer_id",
                      "CAST(1 AS BIGINT) AS producer_bucket")
    h = table(spark, "segment_history", [
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-07", "segment": "gold", "is_active": 0},
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-09", "segment": "silver", "is_active": 1},
    ])
    assert rows(segments.with_segment_at_order(df, h), "purchase_id", "segment") == Counter({(1, None): 1})


def test_buyer_slots_keep_six_oldest(spark):
    a = table(spark, "accounts", [{"user_id": k, "user_bucket": k % 10,
                                   "created_at": t(f"2020-01-{10 - k:02d} 00:00:00") if k != 7 else None}
                                  for k in range(1, 8)] + [{"user_id": 50, "user_bucket": 0, "created_at": t(IN)}])
    h = table(spark, "purchase_history", [
        {"transaction_code": "TXA", "buyer_id": k, "buyer_bucket": k % 10, "ordered_at": t(IN), "released_at": t(IN),
         "purchase_id": 1, "status": "approved", "updated_at": t(IN)} for k in range(1, 8)
    ] + [{"transaction_code": "TXB", "buyer_id": 50, "buyer_bucket": 0, "ordered_at": t(IN), "released_at": t(IN),
          "purchase_id": 2, "status": s, "updated_at": t(IN)} for s in ("a", "b", "c")])
    out = {r.purchase_transaction: r for r in buyers.transaction_buyer_slots(h, a).collect()}
    assert [out["TXA"][f"user{i}"] for i in range(1, 7)] == [6, 5, 4, 3, 2, 1]
    assert out["TXB"].user1 == 50 and out["TXB"].user2 is None


def test_course_progress_reads_null_completion_as_false(spark):
    e = table(spark, "enrollments", [
        {"member_id": 1, "area_id": 1, "buyer_id": 5, "product_id": 9, "is_complete": None, "completed_at": None,
         "joined_at": t("2021-08-01 10:11:12.5"), "status": "Active"},
        {"member_id": 2, "area_id": 1, "buyer_id": None, "product_id": 9, "joined_at": t(IN), "status": "x"},
    ])
    got = rows(engagement.course_progress(e), "user_buyer_id", "is_course_complete", "completion_course_date",
               "join_course_date", "membership_status")
    assert got == Counter({(5, False, None, "2021-08-01 10:11:12", "Active"): 1})


def test_account_created_later_on_the_order_day_is_not_later(spark):
    p = table(spark, "purchases", [{"purchase_id": k, "buyer_id": k, "buyer_bucket": k, "ordered_at": t(IN),
                                    "released_at": t(IN), "order_date": d("2021-08-01")} for k in (1, 2)])
    a = table(spark, "accounts", [
        {"user_id": 1, "user_bucket": 1, "created_at": t("2021-08-01 23:00:00"), "created_date": d("2021-08-01")},
        {"user_id": 2, "user_bucket": 2, "created_at": t("2021-08-02 01:00:00"), "created_date": d("2021-08-02")},
    ])
    assert [r.purchase_id for r in purchases.accounts_created_after_order(p, a).collect()] == [2]


def test_time_to_second_purchase_ranks_ties_by_id_and_ignores_copies(spark):
    def buy(pid, buyer, ordered):
        return {"purchase_id": pid, "buyer_id": buyer, "buyer_bucket": buyer % 10, "ordered_at": t(ordered),
                "released_at": t(ordered), "order_date": d(ordered[:10])}

    p = table(spark, "purchases", [
        buy(1, 1, "2021-08-01 10:00:00"), buy(2, 1, "2021-08-01 10:00:00"), buy(3, 1, "2021-08-20 10:00:00"),
        buy(4, 2, "2021-08-03 23:00:00"), buy(4, 2, "2021-08-03 23:00:00"), buy(5, 2, "2021-08-13 01:00:00"),
        buy(6, 3, "2021-09-05 10:00:00"),
        buy(7, 4, "2021-08-02 10:00:00"), buy(8, 4, "2021-08-30 10:00:00"),
    ])
    a = table(spark, "accounts", [
        {"user_id": u, "user_bucket": u % 10, "created_at": t("2021-07-15 00:00:00")} for u in (1, 2, 3)
    ] + [{"user_id": 4, "user_bucket": 4, "created_at": t("2021-06-01 00:00:00")}])
    got = {r.cohort_month: r for r in reports.time_to_second_purchase(p, a).collect()}
    assert set(got) == {"2021-08", "2021-09"}
    aug = got["2021-08"]
    assert (aug.buyers, aug.repeat_buyers, aug.median_days_to_second, aug.mean_days_to_second) == (2, 2, 5.0, 5.0)
    sep = got["2021-09"]
    assert (sep.buyers, sep.repeat_buyers, sep.median_days_to_second) == (1, 0, None)


def test_second_purchase_destination_labels(spark):
    def buy(pid, buyer, item, ordered):
        return {"purchase_id": pid, "buyer_id": buyer, "buyer_bucket": buyer % 10, "item_id": item,
                "item_bucket": item % 10, "ordered_at": t(ordered), "released_at": t(ordered),
                "order_date": d(ordered[:10])}

    p = table(spark, "purchases", [
        buy(1, 1, 11, "2021-08-01 10:00:00"), buy(2, 1, 11, "2021-08-05 10:00:00"),
        buy(3, 2, 11, "2021-08-01 10:00:00"), buy(4, 2, 12, "2021-08-01 10:00:00"),
        buy(5, 3, 11, "2021-08-01 10:00:00"), buy(6, 3, 13, "2021-08-09 10:00:00"),
        buy(7, 3, 11, "2021-08-10 10:00:00"),
        buy(8, 4, 99, "2021-08-01 10:00:00"), buy(9, 4, 11, "2021-08-02 10:00:00"),
        buy(10, 5, 12, "2021-08-01 10:00:00"),
    ])
    items = table(spark, "product_items", [
        {"item_id": i, "item_bucket": i % 10, "product_id": prod, "product_bucket": prod % 10, "offer_code": "x"}
        for i, prod in ((11, 101), (12, 102), (13, 103))])
    products = table(spark, "products", [
        {"product_id": 101, "product_bucket": 1, "producer_id": 7, "producer_bucket": 7, "format_id": 1},
        {"product_id": 102, "product_bucket": 2, "producer_id": 7, "producer_bucket": 7, "format_id": 8},
        {"product_id": 103, "product_bucket": 3, "producer_id": 8, "producer_bucket": 8, "format_id": 1},
    ])
    a = table(spark, "accounts", [{"user_id": u, "user_bucket": u % 10, "created_at": t("2021-07-15 00:00:00")}
                                  for u in range(1, 6)])
    got = {(r.first_format, r.destination): (r.buyers, r.share_of_format)
           for r in reports.second_purchase_destination(p, items, products, a).collect()}
    ebook = "E-books, Documents"
    assert got == {
        (ebook, "same_product"): (1, 1 / 3), (ebook, "same_producer"): (1, 1 / 3),
        (ebook, "other_producer"): (1, 1 / 3), ("unknown", "unknown"): (1, 1.0),
        ("Online Courses, Members Site, Signature Services", "none"): (1, 1.0),
    }


def test_producer_buyer_retention_attributes_the_first_purchase(spark):
    def buy(pid, buyer, item, ordered):
        return {"purchase_id": pid, "buyer_id": buyer, "buyer_bucket": buyer % 10, "item_id": item,
                "item_bucket": item % 10, "ordered_at": t(ordered), "released_at": t(ordered),
                "order_date": d(ordered[:10])}

    p = table(spark, "purchases", [
        buy(1, 1, 11, "2021-08-01 10:00:00"), buy(2, 1, 11, "2021-08-05 10:00:00"), buy(3, 1, 12, "2021-08-06 10:00:00"),
        buy(4, 2, 13, "2021-08-01 10:00:00"), buy(5, 2, 11, "2021-08-01 10:00:00"),
        buy(6, 3, 99, "2021-08-01 10:00:00"), buy(7, 3, 11, "2021-08-02 10:00:00"),
    ])
    items = table(spark, "product_items", [
        {"item_id": i, "item_bucket": i % 10, "product_id": prod, "product_bucket": prod % 10, "offer_code": "x"}
        for i, prod in ((11, 101), (12, 102), (13, 103))])
    products = table(spark, "products", [
        {"product_id": 101, "product_bucket": 1, "producer_id": 7, "producer_bucket": 7},
        {"product_id": 102, "product_bucket": 2, "producer_id": 7, "producer_bucket": 7},
        {"product_id": 103, "product_bucket": 3, "producer_id": 8, "producer_bucket": 8},
    ])
    a = table(spark, "accounts", [{"user_id": u, "user_bucket": u % 10, "created_at": t("2021-07-15 00:00:00")}
                                  for u in (1, 2, 3)])
    got = {r.producer_id: (r.acquired_buyers, r.returning_buyers, r.repeat_purchases, r.return_rate)
           for r in reports.producer_buyer_retention(p, items, products, a).collect()}
    assert got == {7: (1, 1, 2, 1.0), 8: (1, 0, 0, 0.0)}


def test_category_overrides_come_before_every_other_source(spark):
    from vitrine.config import StudyConfig
    from vitrine.operators.catalog import impute_category

    products = table(spark, "products", [
        {"product_id": 1, "producer_id": 7, "topic": "x", "category": "Music"},
        {"product_id": 2, "producer_id": 7, "topic": "x"},
        {"product_id": 3, "producer_id": 7},
        {"product_id": 4, "producer_id": 8},
    ])
    got = impute_category(products, StudyConfig(category_overrides={1: "Health", 4: "Sports"})).collect()
    assert {r.product_id: r.category for r in got} == {1: "Health", 2: "Music", 3: "Music", 4: "Sports"}

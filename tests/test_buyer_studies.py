"""As-of prices, statuses at a moment, sessions, survival, baskets, intervals and influence on rows built here."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.build import d, m, t, table
from tests.conftest import data_root
from vitrine import jobs
from vitrine.operators.baskets import products_bought_together
from vitrine.operators.engagement import checkout_sessions
from vitrine.operators.influence import influence
from vitrine.operators.revenue import unpriced_gmv_at_last_rate
from vitrine.plans.lifetime import ltv_by_first_format
from vitrine.plans.reports import subscription_survival


def test_purchases_take_the_latest_earlier_rate(spark):
    paid = {"ordered_at": t("2021-08-01 10:00:00"), "released_at": t("2021-08-10 10:00:00"), "total_value": m(10)}
    rows = [(1, "USD", "2021-08-10"), (2, "USD", "2021-08-03"), (3, "USD", "2021-08-01"), (4, "usd", "2021-08-10"), (5, "EUR", "2021-08-10"),
            (6, "BRL", "2021-08-10"), (7, None, "2021-08-10"), (8, "USD", None), (1, "USD", "2021-08-10")]
    purchases = table(spark, "purchases", [{"purchase_id": i, "currency": c, "release_date": r and d(r), **paid} for i, c, r in rows])
    rates = table(spark, "exchange_rates", [{"rate_date": d(day), "from_currency": c, "to_currency": "BRL", "rate": m(r)} for day, c, r in [
        ("2021-08-02", "USD", 5), ("2021-08-04", "USD", 7), ("2021-08-04", "USD", 6), ("2021-08-04", "USD", 6), ("2021-08-12", "USD", 9),
        ("2021-08-10", "EUR", 4)]])
    got = {r.purchase_id: (r.rate_date, r.rate, r.gmv_value_brl) for r in unpriced_gmv_at_last_rate(purchases, rates).collect()}
    none = (None, None, None)
    assert got == {1: (d("2021-08-04"), 6, 60), 2: (d("2021-08-02"), 5, 50), 3: none, 4: none, 8: none}


def test_sessions_end_after_more_than_the_gap_and_late_events_join_them(spark):
    rows = [(1, "A", "10:00:00", 1, 7), (1, "A", "10:00:00", 1, 7), (2, "A", "10:30:00", 4, None), (3, "A", "11:00:00.000001", 1, 8),
            (4, "A", "11:30:00", 2, 8), (5, None, "10:00:00", 4, 7), (6, "B", "23:59:59", 1, 7)]
    event = lambda i, tx, at, kind, device: {"event_id": i, "transaction_code": tx, "occurred_at": t(f"2022-01-01 {at}"),
                                             "event_type_id": kind, "device_id": device}
    sessions = lambda rows: sorted((r.purchase_transaction, r.session_start.hour, r.events, r.devices, r.has_purchase)
                                   for r in checkout_sessions(table(spark, "customer_events", [event(*r) for r in rows])).collect())
    assert sessions(rows) == [("A", 10, 2, 1, True), ("A", 11, 2, 1, False), ("B", 23, 1, 1, False)]
    assert sessions([*rows, (9, "A", "10:45:00", 1, 9)])[0] == ("A", 10, 5, 3, True)
    assert sessions([]) == []


def test_running_subscriptions_count_up_to_their_age(spark):
    rows = [("2023-01-01", "2023-02-15"), ("2023-01-01", None), ("2023-05-01", None), ("2023-04-20", "2023-04-10"), ("2023-07-01", None)]
    subscriptions = table(spark, "subscriptions", [
        {"subscription_id": i, "started_at": t(a), "cancelled_at": b and t(b)} for i, (a, b) in enumerate(rows)] * 2)
    got = {r.age_month: (r.at_risk, r.survival) for r in subscription_survival(subscriptions).collect()}
    assert set(got) == set(range(7)) and got[0] == (4, 1) and got[1] == (3, 0.75)
    assert got[2] == (2, pytest.approx(0.5)) and got[6] == (1, pytest.approx(0.5))


def shop(spark, baskets):
    """Purchases in which every buyer buys the products of their basket, each twice."""
    sold = [(b, p) for b, basket in enumerate(baskets) for p in basket for _ in range(2)]
    products = sorted({p for _, p in sold})
    return (table(spark, "purchases", [{"purchase_id": i, "buyer_id": b or None, "item_id": p, "item_bucket": 0} for i, (b, p) in enumerate(sold)]),
            table(spark, "product_items", [{"item_id": p, "item_bucket": 0, "product_id": p, "product_bucket": 0} for p in products]),
            table(spark, "products", [{"product_id": p, "product_bucket": 0, "producer_id": p} for p in products]))


def test_rules_are_those_of_counting_every_set(spark):
    r = random.Random(4)
    baskets = [{1, 2, 3, 4}, *({r.randrange(1, 12) for _ in range(r.randrange(1, 7))} for _ in range(150)), set(range(1, 60))]
    got = {(tuple(x.antecedent), x.consequent): (x.buyers, x.confidence, x.lift) for x in products_bought_together(*shop(spark, baskets)).collect()}
    # Purchases without a buyer are no basket.
    known = baskets[1:]
    sets = Counter(s for b in known for k in range(1, 5) for s in combinations(sorted(b & set(range(1, 12))), k))
    want = {}
    for s, n in sets.items():
        for last in s if len(s) > 1 and n >= 5 else ():
            rest = tuple(x for x in s if x != last)
            want[rest, last] = (n, pytest.approx(n / sets[rest]), pytest.approx(n / sets[rest] / (sets[last,] / len(known))))
    assert want and {k: v for k, v in got.items() if len(k[0]) < 4} == want
    assert products_bought_together(*shop(spark, [set(), {1, 2}])).count() == 0


def test_influence_solves_its_equations(spark):
    r = random.Random(3)
    links = {(a, b): r.randrange(1, 9) for a, b in ((r.randrange(30), r.randrange(30, 60)) for _ in range(50))}
    links |= {(100, i): 1 for i in range(101, 140)}
    nodes = sorted({n for link in links for n in link})
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in links.items():
        w[nodes.index(a), nodes.index(b)] = w[nodes.index(b), nodes.index(a)] = n
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * w / w.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    got = {x.node: x.influence for x in influence(spark.createDataFrame([(*k, n) for k, n in links.items()], "a long, b long, weight long")).collect()}
    assert [got[n] for n in nodes] == pytest.approx(want, rel=1e-7) and sum(got.values()) == pytest.approx(1)


def test_influence_covers_both_roles(spark):
    tables_dir = str(data_root() / "odd")
    rows = jobs.sales_network_influence(spark, tables_dir).collect()
    assert sum(r.influence for r in rows) == pytest.approx(1) and len({r.user_id for r in rows}) == len(rows)
    assert sum(r.affiliate_purchases for r in rows) == sum(r.producer_purchases for r in rows) > 0
    assert all(r.influence > 0.15 / len(rows) for r in rows)


def test_intervals_hold_the_quantiles_of_drawing_buyers_again(spark):
    r = np.random.default_rng(5)
    groups = {1: r.lognormal(3, 1.5, 400), 2: np.r_[np.zeros(35), 1000.0], 8: np.full(50, 2.5), 99: r.gamma(1, 9, 60)}
    rows = [(int(f * 10_000 + i), f, int(v > np.median(vs)), float(v)) for f, vs in groups.items() for i, v in enumerate(vs)]
    outcomes = spark.createDataFrame(rows, "user_buyer_id long, product_id long, later_purchases long, value_brl double")
    products = table(spark, "products", [{"product_id": f, "format_id": f} for f in groups])
    got = {x.product_category: x for x in ltv_by_first_format(outcomes, products).collect()}
    assert set(got) == {"E-books, Documents", "Software", "Online Courses, Members Site, Signature Services", None}
    for (f, values), label in zip(groups.items(), ["E-books, Documents", "Software", "Online Courses, Members Site, Signature Services", None]):
        x, returned = got[label], values > np.median(values)
        assert x.buyers == len(values) and x.mean_value_brl == pytest.approx(values.mean()) and x.repurchase_rate == returned.mean()
        drawn = r.integers(0, len(values), (20_000, len(values)))
        for low, high, means in ((x.value_low, x.value_high, values[drawn].mean(axis=1)),
                                 (x.repurchase_low, x.repurchase_high, returned[drawn].mean(axis=1))):
            a, b, c, e = np.quantile(means, [0.005, 0.05, 0.95, 0.995])
            assert a - 1e-9 <= low <= b + 1e-9 and c - 1e-9 <= high <= e + 1e-9

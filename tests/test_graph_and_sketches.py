"""Queries without an exact SQL statement: connected components against a brute-force union-find,
and the bounded-error summaries against exact counts within their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine import jobs
from vitrine.operators.components import connected_components
from vitrine.operators.purchases import distinct_purchases, purchase_products
from vitrine.sources import load_table


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tx = {}
    for tx, buyer in pairs:
        if buyer is None:
            continue
        find(buyer)
        by_tx.setdefault(tx, []).append(buyer)
    for members in by_tx.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("few_edges", [1_000_000, 100, 0])
def test_components_of_many_shapes(spark, few_edges):
    chain, star = [(i, i + 1) for i in range(300)], [(1000, i) for i in range(900, 1100)]
    loose = [(2000, 2000), (2001, None), (None, 2002), (None, None)]
    edges = spark.createDataFrame(chain + star + loose, "a long, b long")
    got = connected_components(edges, few_edges).collect()
    expected = {i: 0 for i in range(301)} | {i: 900 for i in range(900, 1100)} | {i: i for i in (2000, 2001, 2002)}
    assert len(got) == len(expected) and dict(map(tuple, got)) == expected


def test_components_of_few_edges_take_few_jobs(spark):
    # Every job leaves plans and task records with the driver.
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    spark.sparkContext.setJobGroup("few-edges", "components of few edges")
    try:
        assert connected_components(edges).count() == 301
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-edges")) <= 8


def _resolved(spark, tables):
    p, i, pr = (load_table(spark, tables, n) for n in ("purchases", "product_items", "products"))
    return purchase_products(distinct_purchases(p), i, pr)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_buyer_estimates_within_five_percent(spark, dataset):
    tables = str(data_root() / dataset)
    exact = {r[0]: r[1] for r in _resolved(spark, tables).groupBy("product_id").agg(
        F.countDistinct("buyer_id")).collect()}
    est = {r.product_id: r.buyers_estimate for r in jobs.approx_distinct_buyers_per_product(spark, tables).collect()}
    assert set(est) == set(exact)
    for pid, n in exact.items():
        assert abs(est[pid] - n) <= 0.05 * n, (pid, n, est[pid])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_are_present_values_within_rank_bound(spark, dataset):
    from vitrine.functions import format_label
    from vitrine.operators.revenue import gross_amount

    tables = str(data_root() / dataset)
    p = load_table(spark, tables, "purchases").where(F.col("currency") == "BRL")
    i, pr = (load_table(spark, tables, n) for n in ("product_items", "products"))
    vals = purchase_products(distinct_purchases(p), i, pr).select(
        format_label("format_id").alias("c"), gross_amount().cast("double").alias("g")).where("g IS NOT NULL")
    groups = {}
    for r in vals.collect():
        groups.setdefault(r.c, []).append(r.g)
    out = {r.product_category: r for r in jobs.gross_amount_quantiles_by_format(spark, tables).collect()}
    assert set(out) == set(groups)
    for c, xs in groups.items():
        xs.sort()
        n = len(xs)
        tol = max(1, math.ceil(0.01 * n))
        row = out[c]
        assert row.purchases == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert ranks, (c, v)
            assert min(abs(k - q * n) for k in ranks) <= tol, (c, q, v)


def test_heavy_hitters_cover_every_product_over_one_percent(spark):
    tables = str(data_root() / "sf0.01")
    base = _resolved(spark, tables).select(F.substring(F.col("order_date").cast("string"), 1, 7).alias("m"),
                                           "product_id", "purchase_id")
    counts = base.groupBy("m", "product_id").count()
    totals = base.groupBy("m").count().withColumnRenamed("count", "t")
    share = {(r.m, r.product_id): r["count"] / r.t for r in counts.join(totals, "m").collect()}
    got = {(r.order_month, r.product_id): r.share_estimate
           for r in jobs.heavy_hitter_products_by_month(spark, tables).collect()}
    assert {k for k, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[k] >= 0.009 and abs(share[k] - v) <= 0.001 for k, v in got.items())

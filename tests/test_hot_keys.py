"""Operators that must stay exact when one key holds a large share of the rows.

Each test builds a table where one key, partition value or bucket dominates or
is NULL, runs the operator and compares it with a brute-force count or the
exact expected rows.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.build import t, table
from vitrine.operators import segments
from vitrine.plans.tables import merge_by_key, refresh_partitions


def _brute_transitions(rows: list[dict]) -> Counter:
    order = ["updated_at", "status", "buyer_id", "released_at", "transaction_code", "ordered_at"]

    def key(r):
        return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in order)

    by_purchase: dict[int, list[dict]] = {}
    seen = set()
    for r in rows:
        ident = tuple(sorted(r.items()))
        if ident in seen:
            continue
        seen.add(ident)
        by_purchase.setdefault(r["purchase_id"], []).append(r)
    moves, purchases = Counter(), Counter()
    for versions in by_purchase.values():
        versions.sort(key=key)
        pairs = Counter((a["status"], b["status"]) for a, b in zip(versions, versions[1:]))
        moves.update(pairs)
        purchases.update(pairs.keys())
    return Counter({k: (moves[k], purchases[k]) for k in moves})


def test_segment_transitions_count_every_pair_of_snapshots(spark):
    rows = [
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-07", "segment": "A", "is_active": 0},
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-07", "segment": "B", "is_active": 0},
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-08", "segment": "A", "is_active": 1},
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-08", "segment": None, "is_active": 0},
        {"user_id": 1, "user_bucket": 1, "month_key": "2021-10", "segment": "C", "is_active": 0},
        {"user_id": 2, "user_bucket": 2, "month_key": "2021-12", "segment": "A", "is_active": 0},
        {"user_id": 2, "user_bucket": 2, "month_key": "2022-01", "segment": "A", "is_active": 1},
    ]
    got = {(r.from_segment, r.to_segment): r.producers
           for r in segments.segment_transitions(table(spark, "segment_history", rows)).collect()}
    assert got == {("A", "A"): 2, ("A", None): 1, ("B", "A"): 1, ("B", None): 1}


def test_partition_refresh_splits_a_hot_partition_value(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        # A third of the rows fall on one day; the others spread over twenty days.
        rows = spark.range(300_000).select(
            "id",
            F.when(F.col("id") % 3 == 0, F.lit("2021-08-01"))
            .otherwise(F.format_string("2021-09-%02d", (F.col("id") % 20 + 1).cast("int"))).alias("day"),
            F.sha2(F.col("id").cast("string"), 256).alias("pad"),
        )
        out = str(Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "t")
        refresh_partitions(rows, out, "day")
        hot = list((Path(out) / "day=2021-08-01").glob("*.parquet"))
        cold = list((Path(out) / "day=2021-09-07").glob("*.parquet"))
        assert len(hot) > 1 and len(cold) >= 1
        stored = spark.read.parquet(out)
        assert stored.count() == 300_000
        assert stored.select("id").distinct().count() == 300_000
        assert stored.where(F.col("day") == "2021-08-01").count() == 100_000
    finally:
        spark.conf.set(setting, previous)


def test_keyed_merge_keeps_other_keys_of_a_null_bucket(spark):
    schema = T.StructType([T.StructField("day", T.StringType()), T.StructField("device", T.StringType()),
                           T.StructField("events", T.LongType())])
    path = str(Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "daily")
    key = ["day", "device"]

    def merge(*rows):
        merge_by_key(spark.createDataFrame(rows, schema), path, key,
                     lambda df: df.groupBy(*key).agg(F.max("events").alias("events")), bucket=F.col("day"))

    merge((None, "A", 1), (None, "B", 2), ("d1", "A", 3))
    merge((None, "A", 5))
    merge(("d2", "B", 7))
    got = {(r.day, r.device): r.events for r in spark.read.parquet(path).select(*key, "events").collect()}
    assert got == {(None, "A"): 5, (None, "B"): 2, ("d1", "A"): 3, ("d2", "B"): 7}

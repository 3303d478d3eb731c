"""Streaming jobs survive a stop and restart, keep late rows and never double rows.

The feed is the sf0.01 table cut into several files in a scratch folder; the
first run sees only part of them, the second run (same checkpoint) sees the rest
plus an exact redelivery of an already-processed file.
"""

from __future__ import annotations

import shutil
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.build import t, table
from tests.compare import norm
from tests.conftest import data_root
from vitrine.sources import load_table
from vitrine.streaming import streams


def _rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _split_feed(name: str, parts: int) -> tuple[Path, list[Path]]:
    """Cut one table into ``parts`` files, in row order, in a fresh scratch folder."""
    src = pq.read_table(data_root() / "sf0.01" / f"{name}.parquet")
    scratch = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pieces = []
    step = -(-src.num_rows // parts)
    for i in range(parts):
        f = scratch / "pieces" / f"part-{i:03d}.parquet"
        f.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(src.slice(i * step, step), f)
        pieces.append(f)
    return scratch, pieces


def _feed_dir(scratch: Path, name: str) -> Path:
    d = scratch / "tables" / f"{name}.parquet"
    d.mkdir(parents=True, exist_ok=True)
    return d


def _deliver(files: list[Path], feed: Path, suffix: str = "") -> None:
    for f in files:
        shutil.copy(f, feed / f"{f.stem}{suffix}.parquet")


@pytest.fixture()
def events_feed():
    scratch, pieces = _split_feed("customer_events", 4)
    return scratch, pieces


def test_events_dedup_stream_restart(spark, events_feed):
    scratch, pieces = events_feed
    feed = _feed_dir(scratch, "customer_events")
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    _deliver(pieces[:2], feed)
    streams.events_dedup_stream(spark, tables, out, ck).awaitTermination()
    _deliver(pieces[2:], feed)
    _deliver(pieces[:1], feed, suffix="-redelivered")
    streams.events_dedup_stream(spark, tables, out, ck).awaitTermination()
    cols = ["event_id", "transaction_code", "event_type_id", "device_id", "device_name", "occurred_at",
            "received_at", "page_url"]
    got = spark.read.parquet(out).select(*cols)
    want = load_table(spark, str(data_root() / "sf0.01"), "customer_events").distinct()
    assert got.count() == got.select("event_id").distinct().count()
    assert _rows(got) == _rows(want)


def test_hourly_stream_restart(spark, events_feed):
    from pyspark.sql import functions as F

    scratch, pieces = events_feed
    feed = _feed_dir(scratch, "customer_events")
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    _deliver(pieces[1:3], feed)
    streams.purchase_events_per_hour_stream(spark, tables, out, ck).awaitTermination()
    _deliver(pieces[:1] + pieces[3:], feed)
    _deliver(pieces[1:2], feed, suffix="-redelivered")
    streams.purchase_events_per_hour_stream(spark, tables, out, ck).awaitTermination()
    got = streams.latest_rows(spark, out, ["hour_start", "device"]).select("hour_start", "device", "events",
                                                                           "transactions")
    assert got.schema["hour_start"].dataType.typeName() == "timestamp_ntz"
    ev = load_table(spark, str(data_root() / "sf0.01"), "customer_events").where(F.col("event_type_id") == 4)
    want = ev.groupBy(F.date_trunc("hour", "occurred_at").alias("h"),
                      F.coalesce("device_name", F.lit("Others")).alias("d")).agg(
        F.countDistinct("event_id"), F.countDistinct("transaction_code"))
    assert _rows(got) == _rows(want)


def test_alert_stream_restart_matches_batch(spark):
    import duckdb

    scratch, pieces = _split_feed("purchase_history", 4)
    feed = _feed_dir(scratch, "purchase_history")
    out, ck = str(scratch / "out"), str(scratch / "ck")
    tables = str(scratch / "tables")
    _deliver(pieces[2:], feed)
    streams.shared_transaction_alerts_stream(spark, tables, out, ck).awaitTermination()
    first = _rows(streams.latest_rows(spark, out, ["purchase_transaction"]))
    _deliver(pieces[:2], feed)
    _deliver(pieces[2:3], feed, suffix="-again")
    streams.shared_transaction_alerts_stream(spark, tables, out, ck).awaitTermination()
    got = _rows(streams.latest_rows(spark, out, ["purchase_transaction"]))
    src = data_root() / "sf0.01" / "purchase_history.parquet"
    want = Counter(tuple(norm(x) for x in r) for r in duckdb.sql(
        f"SELECT transaction_code, count(DISTINCT buyer_id), min(updated_at) FROM '{src}' "
        "GROUP BY transaction_code HAVING count(DISTINCT buyer_id) >= 2").fetchall())
    assert got == want
    assert first and len(first) < len(got)


def test_alert_stream_keeps_each_buyer_once_and_no_times(spark):
    scratch = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    seen = lambda code, buyer, hour: {"transaction_code": code, "buyer_id": buyer, "updated_at": hour and t(f"2021-08-01 {hour}:00:00")}

    def deliver(*rows) -> int:
        table(spark, "purchase_history", rows).write.mode("append").parquet(f"{tables}/purchase_history.parquet")
        query = streams.shared_transaction_alerts_stream(spark, tables, out, ck)
        query.awaitTermination()
        return max(s["numRowsTotal"] for s in query.lastProgress["stateOperators"] if s["operatorName"] == "dedupe")

    # B has one buyer; C never gets a second one that is known; the NULL transaction has two.
    first = [seen("A", 1, "10"), seen("A", 1, "11"), seen("A", 2, "12"), seen("A", None, "09"), seen("B", 1, "10"), seen("B", 1, "12"),
             seen("C", 1, "10"), seen("C", None, "11"), seen(None, 1, "10"), seen(None, 2, None)]
    assert deliver(*first) == 6
    # The same rows again, an earlier time of a known buyer, and a second buyer for B.
    assert deliver(*first, seen("A", 2, "08"), seen("B", 3, None)) == 7
    got = {r.purchase_transaction: (r.buyer_count, r.first_seen_at)
           for r in streams.latest_rows(spark, out, ["purchase_transaction"]).collect()}
    assert got == {"A": (2, t("2021-08-01 08:00:00")), "B": (2, t("2021-08-01 10:00:00")), None: (2, t("2021-08-01 10:00:00"))}


def test_release_day_stream_restart(spark):
    import duckdb

    import vitrine

    scratch, pieces = _split_feed("purchases", 4)
    feed = _feed_dir(scratch, "purchases")
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    shutil.copy(data_root() / "sf0.01" / "exchange_rates.parquet", scratch / "tables" / "exchange_rates.parquet")
    _deliver(pieces[2:], feed)
    streams.gmv_by_release_day_stream(spark, tables, out, ck, files_per_batch=1).awaitTermination()
    _deliver(pieces[:2], feed)
    _deliver(pieces[2:3], feed, suffix="-again")
    streams.gmv_by_release_day_stream(spark, tables, out, ck).awaitTermination()
    sql = (Path(vitrine.__file__).parent / "streaming" / "gmv_by_release_day_stream.sql").read_text()
    con = duckdb.connect()
    for name in ("purchases", "exchange_rates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root() / 'sf0.01' / name}.parquet'")
    want = Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())
    assert _rows(streams.latest_rows(spark, out, ["release_date"])) == want


def test_device_event_stream_restart(spark, events_feed):
    from vitrine import jobs

    scratch, pieces = events_feed
    feed = _feed_dir(scratch, "customer_events")
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    shutil.copy(data_root() / "sf0.01" / "purchases.parquet", scratch / "tables" / "purchases.parquet")
    _deliver(pieces[2:], feed)
    streams.purchase_device_events_stream(spark, tables, out, ck).awaitTermination()
    _deliver(pieces[:2], feed)
    _deliver(pieces[2:3], feed, suffix="-again")
    streams.purchase_device_events_stream(spark, tables, out, ck).awaitTermination()
    want = jobs.purchase_device_events(spark, str(data_root() / "sf0.01"))
    assert _rows(spark.read.parquet(out)) == _rows(want)


def test_tracking_stream_corrects_purchases_when_events_arrive_later(spark):
    from vitrine import jobs

    scratch, events = _split_feed("customer_events", 3)
    _, sold = _split_feed("purchases", 3)
    feeds = {"purchases": sold, "customer_events": events}
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    dirs = {name: _feed_dir(scratch, name) for name in feeds}
    # Purchases run ahead of their events at first; later events run ahead of purchases.
    _deliver(sold[:2], dirs["purchases"])
    _deliver(events[2:], dirs["customer_events"])
    streams.purchase_tracking_stream(spark, tables, out, ck, files_per_batch=1).awaitTermination()
    first = _rows(streams.tracked_purchases(spark, out))
    _deliver(events[:2], dirs["customer_events"])
    streams.purchase_tracking_stream(spark, tables, out, ck).awaitTermination()
    _deliver(sold[2:], dirs["purchases"])
    _deliver(sold[:1], dirs["purchases"], suffix="-again")
    _deliver(events[:1], dirs["customer_events"], suffix="-again")
    streams.purchase_tracking_stream(spark, tables, out, ck).awaitTermination()
    got = _rows(streams.tracked_purchases(spark, out))
    assert got == _rows(jobs.purchase_tracking_stream(spark, str(data_root() / "sf0.01")))
    assert first - got and len(first) < len(got)


def test_missed_payment_alerts_are_withdrawn_by_late_payments(spark):
    from vitrine import jobs

    scratch, pieces = _split_feed("purchases", 4)
    feed = _feed_dir(scratch, "purchases")
    out, ck, tables = str(scratch / "out"), str(scratch / "ck"), str(scratch / "tables")
    for name in ("product_items", "subscriptions"):
        shutil.copy(data_root() / "sf0.01" / f"{name}.parquet", scratch / "tables" / f"{name}.parquet")
    subscriptions = load_table(spark, tables, "subscriptions")
    _deliver(pieces[::2], feed)
    streams.missed_payments_stream(spark, tables, out, ck, files_per_batch=1).awaitTermination()
    first = _rows(streams.missed_payments(spark, out, subscriptions))
    _deliver(pieces[1::2], feed)
    _deliver(pieces[2:3], feed, suffix="-again")
    streams.missed_payments_stream(spark, tables, out, ck).awaitTermination()
    got = _rows(streams.missed_payments(spark, out, subscriptions))
    assert got == _rows(jobs.missed_payments_stream(spark, str(data_root() / "sf0.01")))
    assert first - got and got - first

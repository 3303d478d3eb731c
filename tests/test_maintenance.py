"""Ingest and refresh of stored tables: bad files, reruns, quarantined rows, late and withdrawn purchases."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.build import t, table
from tests.compare import rows_of_spark
from tests.conftest import data_root
from vitrine import jobs
from vitrine.plans.features import FEATURE_COLUMNS
from vitrine.plans.maintenance import (
    add_purchase_versions,
    ingest_purchases,
    ingest_subscriptions,
    read_added_state,
    read_ingested,
    refresh_purchase_features,
)

NAMES = {"id": "subscription_id", "estado": "status", "inicio": "started_at"}


def _scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _purchases(spark, *rows):
    return table(spark, "purchases", [{"purchase_id": i, "buyer_id": b, "ordered_at": o and t(o)} for i, b, o in rows])


def test_ingest_replaces_the_earlier_result_and_keeps_every_row_once(spark):
    root = _scratch()
    first, second = str(root / "first"), str(root / "second")
    _purchases(spark, (1, 5, "2021-07-01 10:00:00"), (1, 5, "2021-07-01 10:00:00"), (2, None, "2021-08-01 10:00:00"),
               (None, 5, None), (3, 6, None), (4, 6, "2021-09-01 10:00:00")).write.parquet(f"{first}/purchases.parquet")
    _purchases(spark, (9, 5, "2021-07-02 10:00:00")).write.parquet(f"{second}/purchases.parquet")
    out = str(root / "out")
    assert sorted(r.purchase_id for r in ingest_purchases(spark, first, out).collect()) == [1, 4]
    reasons = [r.quarantine_reason for r in read_ingested(spark, out, "quarantine").collect()]
    assert sorted(reasons) == ["missing buyer_id", "missing ordered_at", "missing purchase_id"]
    assert [r.purchase_id for r in ingest_purchases(spark, second, out).collect()] == [9]
    assert read_ingested(spark, out, "quarantine").count() == 0


def test_ingest_names_the_file_that_lacks_a_column_and_publishes_nothing(spark):
    root = _scratch()
    _purchases(spark, (1, 5, "2021-07-01 10:00:00")).coalesce(1).write.parquet(f"{root}/purchases.parquet")
    whole = next((root / "purchases.parquet").glob("*.parquet"))
    pq.write_table(pq.read_table(whole).drop_columns(["total_value"]), root / "purchases.parquet" / "zz-short.parquet")
    with pytest.raises(ValueError, match=r"zz-short\.parquet \(total_value: .* missing"):
        ingest_purchases(spark, str(root), str(root / "out"))
    assert not (root / "out").exists()


def test_subscription_files_are_renamed_and_checked(spark):
    root = _scratch()
    source, out = str(root / "files"), str(root / "out")
    rows = "id bigint, extra string, estado string, inicio timestamp_ntz"
    spark.createDataFrame([(1, "x", " Active ", t("2021-01-01 00:00:00")), (2, "y", None, t("2021-01-02 00:00:00"))],
                          rows).write.parquet(source)
    spark.createDataFrame([(t("2021-01-03 00:00:00"), "active", 3)], "inicio timestamp_ntz, estado string, id bigint"
                          ).write.mode("append").parquet(source)
    got = ingest_subscriptions(spark, source, out, NAMES)
    assert got.columns == ["subscription_id", "status", "started_at"]
    assert {(r.subscription_id, r.status) for r in got.collect()} == {(1, " Active "), (2, None), (3, "active")}
    spark.createDataFrame([("4", "active", t("2021-01-03 00:00:00"))], "id string, estado string, inicio timestamp_ntz"
                          ).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="id: declared bigint, stored string"):
        ingest_subscriptions(spark, source, out, NAMES)


def test_replayed_and_late_batches_keep_the_winning_version(spark):
    target = str(_scratch() / "state")

    def batch(*rows):
        return table(spark, "purchase_history", [
            {"purchase_id": i, "status": s, "updated_at": t(u)} for i, s, u in rows])

    late = batch((1, "APPROVED", "2021-07-03 00:00:00"), (2, "STARTED", "2021-07-03 00:00:00"))
    early = batch((1, "STARTED", "2021-07-01 00:00:00"), (3, "STARTED", "2021-07-01 00:00:00"))
    for name, rows in (("late", late), ("early", early), ("late", late)):
        add_purchase_versions(rows, target, name)
    got = {r.purchase_id: r.status for r in read_added_state(spark, target).collect()}
    assert got == {1: "APPROVED", 2: "STARTED", 3: "STARTED"}
    assert spark.read.parquet(target).count() == 4


def test_refreshed_features_follow_late_and_withdrawn_purchases(spark):
    root = _scratch()
    tables, target = root / "tables", str(root / "features")
    tables.mkdir()
    for file in (data_root() / "sf0.001").glob("*.parquet"):
        shutil.copyfile(file, tables / file.name)
    source = spark.read.parquet(str(data_root() / "sf0.001" / "purchases.parquet"))
    day = jobs.purchase_features(spark, str(tables)).agg(F.min(F.to_date("purchase_release_datetime"))).first()[0]

    def refresh_with(purchases):
        folder = Path(tempfile.mkdtemp(prefix="purchases-", dir=root)) / "files"
        purchases.coalesce(1).write.parquet(str(folder))
        shutil.copyfile(next(folder.glob("*.parquet")), tables / "purchases.parquet")
        got = refresh_purchase_features(spark, str(tables), target).select(*FEATURE_COLUMNS)
        assert rows_of_spark(got) == rows_of_spark(jobs.purchase_features(spark, str(tables)))
        return {str(f.relative_to(target)) for f in Path(target).rglob("*.parquet")}

    refresh_with(source.where(F.col("purchase_id") % 7 != 0))
    complete = refresh_with(source)
    assert refresh_with(source) == complete
    without_day = refresh_with(source.where(F.to_date("released_at").isNull() | (F.to_date("released_at") != F.lit(day))))
    assert {Path(f).parent.name for f in complete ^ without_day} == {f"release_day={day}"}

    # A purchase delivered twice whose two copies both change: the day must not look the same.
    one = jobs.purchase_features(spark, str(tables)).agg(F.min("purchase_id")).first()[0]
    chosen = F.col("purchase_id") == one
    once = source.dropDuplicates(["purchase_id"])
    doubled = once.unionByName(once.where(chosen))
    before = refresh_with(doubled)
    after = refresh_with(doubled.withColumn("total_value", F.when(chosen, F.lit(1)).otherwise(F.col("total_value")).cast("decimal(18,2)")))
    assert len({Path(f).parent.name for f in before ^ after}) == 1

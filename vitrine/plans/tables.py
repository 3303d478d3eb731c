"""Maintained Parquet tables: whole new versions, append-if-new, keyed merge and partition refresh.

These are the write patterns the incremental and streaming jobs need,
expressed with Spark's partitioned Parquet writes:

* ``publish_version`` replaces a whole table in one step.
* ``append_new_rows`` appends rows whose key is not yet stored. The lookup reads
  only the partitions the new rows fall in (partition pruning), so its cost
  follows the batch, not the table.
* ``merge_by_key`` keeps one winning row per key. The table is partitioned by a
  hash bucket of the key; a merge rewrites only the buckets the batch touches,
  with dynamic partition overwrite, after cutting the lineage to the old files.
* ``refresh_partitions`` recomputes and overwrites whole partitions.

All of them are idempotent: replaying a batch leaves the table as it was, which is
what makes restarted streams and replayed batches safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.lineage import checkpointed


def _on_storage(spark: SparkSession, path: str) -> tuple:
    """The file system Spark resolves ``path`` to, and the path on it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _on_storage(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = _on_storage(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _on_storage(spark, table_dir)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def publish_version(rows: DataFrame, table_dir: str, partition_cols: Sequence[str] = ()) -> None:
    """Publish ``rows`` as the whole new content of the table at ``table_dir``.

    The rows go to a folder of their own. Spark marks it as complete after the
    last file is in place, and from then on :func:`published` reads it: readers
    see the old table or the new one, never a mixture, and a failed run publishes
    nothing. Earlier versions stay until their owner removes them.
    """
    version = max(_versions(rows.sparkSession, table_dir), default=0) + 1
    laid_out = rows.hint("rebalance", *partition_cols) if partition_cols else rows
    laid_out.write.partitionBy(*partition_cols).parquet(f"{table_dir}/version={version}")


def published(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The latest complete version of a table written by :func:`publish_version`."""
    for version in reversed(_versions(spark, table_dir)):
        if path_exists(spark, f"{table_dir}/version={version}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{table_dir}/version={version}")
    raise FileNotFoundError(f"no complete version under {table_dir}")


def _laid_out(df: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle so that each partition value is written by as few tasks as its size allows.

    Without this every task writes a file for every partition value it holds.
    The rebalance shuffle groups rows by ``partition_col``; adaptive execution
    splits a value larger than the advisory partition size over several tasks
    (one file each) and packs small values together, so a hot value does not
    land on one task.
    """
    return df.hint("rebalance", partition_col)


def _partition_values(df: DataFrame, col: str) -> list:
    return [r[0] for r in df.select(col).distinct().collect()]


def in_values(col: str, values: list) -> F.Column:
    """``col`` is one of ``values``, NULL included when ``values`` holds None (prunes partitions)."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    return cond | F.col(col).isNull() if len(present) < len(values) else cond


def _null_safe_on(keys: Sequence[str], left: str, right: str) -> F.Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def append_new_rows(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Append the rows of ``batch`` whose key (NULL-safe) is not stored yet; one row per key.

    The set of partition values in a batch is small (for example the event days
    of one micro-batch), so it is collected to prune the read of stored keys.
    """
    spark = batch.sparkSession
    cached = batch.dropDuplicates(list(keys)).persist()
    fresh = cached
    try:
        if path_exists(spark, path):
            parts = _partition_values(fresh, partition_col)
            stored = spark.read.parquet(path).where(in_values(partition_col, parts)).select(*keys)
            fresh = fresh.alias("n").join(stored.alias("s"), _null_safe_on(keys, "n", "s"), "left_anti")
        _laid_out(fresh, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    finally:
        cached.unpersist()


def hash_buckets(key: Sequence[str], buckets: int) -> F.Column:
    """Hash bucket of ``key`` among ``buckets``: even buckets for any key, but a batch of
    scattered keys touches every bucket, so each merge rewrites the whole table."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("bigint")


def id_ranges(col: str, ids_per_bucket: int) -> F.Column:
    """Range bucket of an integer id: ``col`` div ``ids_per_bucket``, NULL ids in bucket -1.

    Every bucket holds at most ``ids_per_bucket`` keys however large the table
    grows, and when ids are issued in increasing order, updates of recent rows
    touch only the newest buckets, so a merge rewrites a few buckets rather than
    the table.
    """
    return F.coalesce(F.expr(f"`{col}` div {int(ids_per_bucket)}"), F.lit(-1)).cast("bigint")


def merge_by_key(batch: DataFrame, path: str, key: Sequence[str], winner: Callable[[DataFrame], DataFrame],
                 buckets: int = 64, bucket_col: str = "key_bucket", bucket: F.Column | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` keeping, per key, the row ``winner`` picks.

    ``winner`` maps rows to one row per key and must be idempotent and
    order-insensitive (a ``min``/``max``-style pick), so that batches may be
    applied in any order and replayed. The table is partitioned by ``bucket``,
    an expression of the key columns (by default :func:`hash_buckets` of the key
    among ``buckets``); only buckets the batch touches are read and rewritten.
    """
    spark = batch.sparkSession
    bucket = hash_buckets(key, buckets) if bucket is None else bucket

    def bucketed(df: DataFrame) -> DataFrame:
        return df.withColumn(bucket_col, bucket)

    incoming = (batch.drop(bucket_col) if bucket_col in batch.columns else batch).persist()
    try:
        if path_exists(spark, path):
            touched = _partition_values(bucketed(incoming), bucket_col)
            stored = spark.read.parquet(path).where(in_values(bucket_col, touched)).drop(bucket_col)
            merged = checkpointed(bucketed(winner(stored.unionByName(incoming))))
        else:
            merged = bucketed(winner(incoming))
        _laid_out(merged, bucket_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            bucket_col).parquet(path)
    finally:
        incoming.unpersist()


def refresh_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite exactly the partitions present in ``rows`` with ``rows`` (others stay)."""
    _laid_out(rows, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col).parquet(path)

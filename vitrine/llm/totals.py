"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.plans.lineage import checkpointed

BLOCK_ROWS = 10_000


def uniform(*parts) -> F.Column:
    """A number in (0, 1) that depends only on ``parts`` (columns or plain values), evenly spread over rows."""
    cols = [p if isinstance(p, F.Column) else F.lit(p) for p in parts]
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") + 0.5) / float(1 << 53)


def with_running_total(rows: DataFrame, group: str, position: str, tie: str, value: str, total: str,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of ``group`` up to and including each row.

    Rows are ordered by ``position``, a non-NULL number in [0, 1] spread roughly
    evenly, then by ``tie``. A group is cut into blocks of about ``block_rows``
    rows along ``position``; block sums give each block its starting total, so
    no group, however large, is sorted in one task. ``group`` must not be NULL.
    ``rows`` is read three times: pass a checkpointed or stored table.
    """
    sizes = checkpointed(rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")))
    blocks = F.ceil(F.col("_rows") / block_rows)
    placed = checkpointed(rows.join(sizes, group).withColumn(
        "_block", F.least(F.floor(F.col(position) * blocks), blocks - 1)).drop("_rows"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_block").agg(F.sum(value).alias("_sum")).select(
        group, "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_block").orderBy(position, tie).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(starts, [group, "_block"]).withColumn(
        total, F.col("_start") + F.sum(value).over(within)).drop("_block", "_start")

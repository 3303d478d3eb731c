"""Placing documents in shards by jump consistent hashing.

A document's shard depends only on its key and the number of shards (Lamping and
Veach, 2014). No ring or lookup table is kept, and when a shard is appended only
the documents that move into it change place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.totals import uniform, with_running_total
from vitrine.plans.lineage import checkpointed

RECORD_OVERHEAD = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: F.Column, shards: int) -> F.Column:
    """Shard of each 64-bit ``key`` among ``shards``."""

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(jump_hash(batch.to_numpy(np.int64).view(np.uint64), shards))

    return place(key)


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and position of each document (doc_id, text).

    Returns one row per document: doc_id, size (UTF-8 bytes of the text plus a
    fixed record overhead), text_crc32, law (``key``: the key and the number of
    shards decide), shard, slot (position within the shard, from 0 without
    gaps) and grown_shard (the shard once one more is appended).

    Slots follow a hash order, so a shard of any size is numbered by many tasks.
    A NULL text counts as empty; rows with the same doc_id, NULL included,
    share a shard and get slots of their own; an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64("doc_id").alias("_key"))
    placed = checkpointed(keyed.withColumns({
        "shard": shard_of(F.col("_key"), shards), "grown_shard": shard_of(F.col("_key"), shards + 1),
        "_place": uniform("slot", F.col("doc_id")), "_one": F.lit(1)}).drop("_key"))
    return with_running_total(placed, "shard", "_place", "doc_id", "_one", "_count").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("_count") - 1).alias("slot"),
        "grown_shard")


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The rows of ``docs`` with their ``shard``, which replaces a column of that name."""
    return docs.withColumn("shard", shard_of(F.xxhash64("doc_id"), shards))

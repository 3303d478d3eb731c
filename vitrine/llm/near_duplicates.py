"""Groups of near-duplicate documents by b-bit MinHash.

Two documents are linked when the Jaccard similarity of their word shingles
reaches a threshold; linked documents, directly or through others, form a group.
Banded minima propose candidates, the kept low bits of the minima estimate their
similarity, and full shingle sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shingles import mixed, shingle_set
from vitrine.operators.components import connected_components
from vitrine.plans.lineage import checkpointed

BAND_ROWS = 6
# Share of the links at the threshold that may have no band in common.
MOST_MISSED = 1.2e-5
# The bands use the first minima; the estimate uses all.
MINIMA = 256
# Low bits kept of each minimum.
KEPT_BITS = 4
# The estimate's standard error at a similarity of 0.8 is 0.026; candidates pass down to over four of them below the threshold.
ESTIMATE_MARGIN = 0.12

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, MINIMA, np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (MINIMA // BAND_ROWS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE = "doc_id long, n_shingles long, shingle_set binary, bands array<long>"


def minima(shingles: np.ndarray, count: int = MINIMA, step: int = 512) -> np.ndarray:
    """Minimum of each of the first ``count`` random orders over the shingles, taken in steps to bound memory."""
    low = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), step):
        np.minimum(low, (short[i:i + step, None] * _FACTORS[:count] + _OFFSETS[:count]).min(axis=0), out=low)
    return low


def bands_needed(threshold: float) -> int:
    """Bands after which few enough pairs at the threshold have none in common."""
    return min(math.ceil(math.log(MOST_MISSED) / math.log1p(-threshold ** BAND_ROWS)), MINIMA // BAND_ROWS) if threshold < 1 else 1


def band_keys(low: np.ndarray, bands: int) -> np.ndarray:
    rows = low[:bands * BAND_ROWS].reshape(bands, BAND_ROWS).astype(np.uint64)
    return mixed((rows * _BAND_FACTORS[:bands]).sum(axis=1)).view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The kept bits of the minima in 64-bit words: first the lowest bit of each minimum, then the next bit of each."""
    planes = low >> np.arange(KEPT_BITS, dtype=np.uint32)[:, None] & np.uint32(1)
    return np.packbits(planes.astype(np.uint8), axis=1, bitorder="little").view(np.int64).ravel()


def digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signatures(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        rows = []
        for text in texts:
            shingles = shingle_set(text.as_py())
            keys = band_keys(minima(shingles, bands * BAND_ROWS), bands) if len(shingles) else []
            rows.append((len(shingles), digest(shingles), keys))
        columns = list(zip(*rows, strict=True)) or [()] * 3
        types = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [ids, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["doc_id", "n_shingles", "shingle_set", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles, and the bits of its minima if its set is the one that stands for its doc_id."""
    numbers = lambda rows: pa.array(rows, pa.list_(pa.int64()))
    for batch in batches:
        ids, texts, chosen, bands = batch.columns
        sets = [shingle_set(t.as_py()) for t in texts]
        bits = [packed_bits(minima(s)) if digest(s) == c.as_py() else None for s, c in zip(sets, chosen, strict=True)]
        yield pa.RecordBatch.from_arrays([ids, numbers([s.view(np.int64) for s in sets]), bands, numbers(bits)],
                                         ["doc_id", "shingles", "bands", "bits"])


def estimated_similarity(a: F.Column, b: F.Column) -> F.Column:
    """Jaccard similarity estimated from two packed signatures, corrected for minima that agree by chance.

    A minimum differs when any of its kept bits does. The expression must stay
    short: a join whose generated method exceeds 8,000 bytes of bytecode runs
    interpreted.
    """
    words, differ = MINIMA // 64, F.lit(0)
    for i in range(words):
        bits = [a[i + bit * words].bitwiseXOR(b[i + bit * words]) for bit in range(KEPT_BITS)]
        differ = differ + F.bit_count(reduce(F.Column.bitwiseOR, bits))
    return 1 - differ / (MINIMA * (1 - 2.0 ** -KEPT_BITS))


def reaches(threshold: float, a: F.Column, b: F.Column) -> F.Column:
    """Whether the Jaccard similarity of two sets is at least ``threshold``, in whole per cent."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= F.lit(round(100 * threshold)) * (F.size(a) + F.size(b) - shared)


def _smallest(signed: DataFrame, key: str, order: str) -> DataFrame:
    """The signature with the smallest ``order`` of each ``key``, in one shuffle."""
    return signed.groupBy(key).agg(F.min(F.struct(order, "bands")).alias("low")).select(key, "low.*")


def _groups(one_each: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, component) of the documents in ``one_each``, signatures with distinct shingle sets, that have a link."""
    members = one_each.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1")
    members = checkpointed(members.join(shared.drop("n"), "bucket"))
    likely = lambda a, b: estimated_similarity(a, b) >= threshold - ESTIMATE_MARGIN
    # Texts meet their bands before they become sets, which are larger than both and so move only once compared.
    # Few documents share a band, and only those need the minima of the estimate.
    compared = one_each.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    full = checkpointed(docs.join(compared, "doc_id").select("doc_id", "text", "shingle_set", "bands").mapInArrow(
        _shingles, "doc_id long, shingles array<long>, bands array<long>, bits array<long>"))

    # Link each bucket's documents to its first one: this joins most of a group without forming its pairs.
    stars = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    bits = full.where("bits IS NOT NULL").select("doc_id", "bits").distinct()
    stars = checkpointed(stars.join(bits.toDF("a", "a_bits"), "a").join(bits.toDF("b", "b_bits"), "b").where(
        likely(F.col("a_bits"), F.col("b_bits"))).select("a", "b"))
    shingles = full.select("doc_id", "shingles")
    links = stars.join(shingles.toDF("a", "a_set"), "a").join(shingles.toDF("b", "b_set"), "b").where(
        reaches(threshold, F.col("a_set"), F.col("b_set"))).select("a", "b")
    linked = checkpointed(connected_components(links))

    # Then compare those that share a bucket and are still apart. The full sets decide within the join, so only
    # links leave it; a pair counts in the first band it shares.
    apart = members.join(linked.toDF("doc_id", "component"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_buckets = apart.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    a = checkpointed(apart.join(open_buckets.select("bucket"), "bucket", "left_semi")).join(full.drop("bits"), "doc_id").join(bits, "doc_id")
    b = a.toDF(*[f"other_{c}" for c in a.columns])
    bridges = a.join(b, (
        (F.col("bucket") == F.col("other_bucket")) & (F.col("component") < F.col("other_component"))
        & (F.least(F.size("shingles"), F.size("other_shingles"))
           >= threshold * F.greatest(F.size("shingles"), F.size("other_shingles")))
        & likely(F.col("bits"), F.col("other_bits"))
        & (F.array_intersect("bands", "other_bands")[0] == F.col("bucket"))
        & reaches(threshold, F.col("shingles"), F.col("other_shingles"))
    )).select(F.col("component").alias("a"), F.col("other_component").alias("b"))
    joined = checkpointed(connected_components(bridges.distinct()))
    return linked.toDF("doc_id", "component").join(joined.toDF("component", "joined"), "component", "full").select(
        F.coalesce("doc_id", "component").alias("doc_id"), F.coalesce("joined", "component").alias("component"))


def near_duplicates(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Group each document (doc_id, text) with its near-duplicates.

    Documents are linked when the Jaccard similarity of their sets of distinct
    five-word shingles is at least ``threshold``, in whole per cent and 0.8 or
    more. Returns one row per document: doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id reachable over links) and kept (whether
    that is its own).

    Documents with equal sets count as one while candidates are compared, and a
    group's documents are first linked to one of them, so a group of copies does
    not grow into its pairs. Every two documents that share a band and end up in
    different groups have been compared; one true link in 100,000 at the
    threshold shares no band, and fewer above it.

    Documents without words and those without a doc_id are linked with nothing
    and kept. Rows that repeat a doc_id get the same component. An empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = checkpointed(docs.mapInArrow(partial(_signatures, bands=bands_needed(threshold)), SIGNATURE))
    sets = checkpointed(_smallest(signed.where("n_shingles > 0 AND doc_id IS NOT NULL"), "shingle_set", "doc_id"))
    groups = _groups(_smallest(sets, "doc_id", "shingle_set"), docs.where("doc_id IS NOT NULL"), threshold)
    components = checkpointed(sets.select("shingle_set", "doc_id").join(groups, "doc_id", "left").select(
        "shingle_set", F.coalesce("component", "doc_id").alias("component")))
    return signed.select("doc_id", "n_shingles", "shingle_set").join(components, "shingle_set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def deduplicated(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """The rows of ``docs``, with all their columns, less those whose group has a smaller doc_id."""
    return docs.join(near_duplicates(docs, threshold).where("NOT kept").select("doc_id"), "doc_id",
                     "left_anti").select(*docs.columns)

"""Nearest vectors by cosine with multiprobe p-stable hashing.

Vectors of unit length are cut into buckets by a few random projections per hash
table. A query does not only visit its own bucket: for each bucket one step
around it, the projections tell how likely a near vector lies there, and buckets
are visited in that order until the chance of having met it is high enough
(Datar et al., 2004; Lv et al., 2007). Candidates of all tables are ranked by
their exact cosine. Queries whose neighbours turn out to be further away than
usual search again, for vectors as far as those.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.totals import uniform
from vitrine.plans.lineage import checkpointed

TABLES = 2
# Chance per table that the visited buckets hold a near vector: both tables together miss one in 25.
FOUND_PER_TABLE = 0.8
CELL_WIDTH = 1.5
MOST_PROJECTIONS = 8
BUCKET_ROWS = 500
# Rows of a bucket and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 4_000, 4_000
SAMPLE_ROWS = 5_000

_normal = np.vectorize(lambda z: 0.5 * (1 + math.erf(z / math.sqrt(2))), otypes=[float])


class HashTables:
    """Random projections of unit vectors, the same for the same dimension and size."""

    def __init__(self, dimension: int, projections: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.projections = projections
        self.directions = random.standard_normal((dimension, TABLES * projections))
        self.offsets = random.random(TABLES * projections) * CELL_WIDTH
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=projections)), np.int64).reshape(3 ** projections, projections)

    def _placed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = (vectors @ self.directions + self.offsets).reshape(len(vectors), TABLES, self.projections)
        return places, np.floor(places / CELL_WIDTH).astype(np.int64)

    @staticmethod
    def _key(cells: np.ndarray) -> np.ndarray:
        """One number for the cells along the last axis, each within 64 of zero."""
        return ((cells + 64) << (np.arange(cells.shape[-1]) * 7)).sum(axis=-1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        return self._key(self._placed(vectors)[1])

    def probes(self, vectors: np.ndarray, nearness: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(row, table, buckets to visit) of query vectors, each in search of vectors with a cosine of ``nearness`` to it.

        Seen from a query at q, a vector with cosine c to it lies at c * q on
        average along a projection, with variance 1 - c * c.
        """
        places, cells = self._placed(vectors)
        centre = nearness[:, None, None] * (places - self.offsets.reshape(TABLES, -1)) + self.offsets.reshape(TABLES, -1)
        spread = np.sqrt(1 - nearness ** 2)[:, None, None, None]
        edges = (cells[..., None] + np.array([0, 1, -1, 0, 1, 2])) * CELL_WIDTH
        below = _normal((edges - centre[..., None]) / spread)
        # Chances of the own cell, the next and the one before, so that steps of 0, 1 and -1 index them.
        chances = np.stack([below[..., i + 1] - below[..., i] for i in (0, 4, 2)], -1)
        for row, table in np.ndindex(len(vectors), TABLES):
            chance = np.prod([chances[row, table, i][self.steps[:, i]] for i in range(self.projections)], axis=0) \
                if self.projections else np.ones(1)
            order = np.argsort(-chance, kind="stable")
            count = int(np.searchsorted(np.cumsum(chance[order]), FOUND_PER_TABLE)) + 1
            yield row, table, self._key(cells[row, table] + self.steps[order[:count]])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def usable(vectors: DataFrame) -> DataFrame:
    """The (vec_id, embedding) rows that have a direction, with components as doubles.

    Left out are NULL ids and vectors, vectors that are all zero or hold NULL or
    non-finite components, and those whose dimension isn't the commonest one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("d")).agg(F.count("vec_id").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    return rows.where(F.size("embedding") == (common.d if common else 0))


def _nearness(rows: DataFrame, total: int, k: int) -> tuple[int, float]:
    """Dimension of the vectors and a typical cosine of a k-th nearest one, measured on a sample of bounded size."""
    sample = rows.where(uniform("neighbours", F.col("vec_id")) < SAMPLE_ROWS / max(total, 1)).limit(2 * SAMPLE_ROWS).toArrow()
    if sample.num_rows <= k:
        return (_matrix(sample["embedding"]).shape[1] if sample.num_rows else 1), 0.0
    unit = _unit(_matrix(sample["embedding"]))
    near = np.sort(unit[:500] @ unit.T, axis=1)[:, -k - 1]
    return unit.shape[1], float(np.clip(np.quantile(near, 0.25), 0, 0.99))


def _best(k: int):
    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        """The k best members for each query, smaller ids first among equals."""
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and members.num_rows:
            q, m = _matrix(queries["embedding"]), _matrix(members["embedding"])
            q_ids, m_ids = queries["query_id"].to_numpy(), members["vec_id"].to_numpy()
            q_size, m_size = (np.sqrt((x * x).sum(axis=1)) for x in (q, m))
            rough = (q / q_size[:, None]) @ (m / m_size[:, None]).T
            rough[q_ids[:, None] == m_ids] = -2
            least = np.partition(rough, max(len(m) - k, 0), axis=1)[:, max(len(m) - k, 0)] - 1e-9
            for i, (query_id, low) in enumerate(zip(q_ids, least, strict=True)):
                near = np.flatnonzero(rough[i] >= max(low, -1.5))
                # Summed in the same order for every pair, so equal vectors get equal scores.
                score = (m[near] * q[i]).sum(axis=1) / (m_size[near] * q_size[i])
                top = np.lexsort((m_ids[near], -score))[:k]
                found.append((np.full(len(top), query_id), m_ids[near][top], score[top]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    return compare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding), found with high probability.

    Returns query_id, rank (from 1), vec_id and score (the cosine in double
    precision), nearest first and smaller vec_id first among equals. A query is
    never its own neighbour; if there are fewer than ``k`` other vectors, all
    are returned. Rows that :func:`usable` leaves out take no part, and a vec_id
    that is repeated counts once per distinct vector. Tables without usable rows
    give an empty result.

    The number of projections follows the number of vectors, so buckets keep
    their size; small tables have one bucket and are searched in full. Buckets
    and queries meet in blocks of bounded size, however common a vector is.
    """
    rows = checkpointed(usable(vectors))
    total = rows.count()
    dimension, nearness = _nearness(rows, total, k)
    projections = min(MOST_PROJECTIONS, max(0, int(math.log(max(total, 1) / BUCKET_ROWS, 3))))
    tables = HashTables(dimension, projections)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = tables.buckets(_unit(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                                 ["vec_id", "embedding", "buckets"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                visits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
                for row, table, buckets in tables.probes(_unit(_matrix(batch.column(1))), batch.column(2).to_numpy()):
                    visits[row] += [{"table": table, "bucket": b} for b in buckets.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(visits, pa.list_(pa.struct([("table", pa.int32()), ("bucket", pa.int64())])))],
                    ["query_id", "embedding", "visits"])

    members = rows.mapInArrow(place, "vec_id long, embedding array<double>, buckets array<long>").select(
        "vec_id", "embedding", F.posexplode("buckets").alias("table", "bucket"))
    sizes = checkpointed(members.groupBy("table", "bucket").agg(F.ceil(F.count("vec_id") / BLOCK_ROWS).alias("blocks")))
    asked = checkpointed(usable(queries).where(F.size("embedding") == dimension))
    parts = math.ceil(max(asked.count(), 1) / BLOCK_QUERIES)
    in_part = lambda c, n: F.pmod(F.xxhash64(c), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))

    members = members.join(sizes, ["table", "bucket"]).select(
        "table", "bucket", in_part("vec_id", F.col("blocks")).alias("block"), every(F.lit(parts).cast("bigint")).alias("part"),
        "vec_id", "embedding")
    meet = ["table", "bucket", "block", "part"]

    def compared(asked: DataFrame) -> DataFrame:
        """(query_id, vec_id, score) of the best members in each block that the queries (vec_id, embedding, nearness) visit."""
        visits = asked.mapInArrow(visit, "query_id long, embedding array<double>, visits array<struct<table: int, bucket: long>>")
        visits = visits.select("query_id", "embedding", F.inline("visits")).join(sizes, ["table", "bucket"]).select(
            "table", "bucket", every(F.col("blocks")).alias("block"), in_part("query_id", F.lit(parts).cast("bigint")).alias("part"),
            "query_id", "embedding")
        return visits.groupBy(*meet).cogroup(members.groupBy(*meet)).applyInArrow(
            _best(k), "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score")

    found = ranked(compared(asked.withColumn("nearness", F.lit(nearness))))
    if not projections:
        return found
    found = checkpointed(found)
    # The k-th nearest vector is at least as near as the k-th found.
    reached = found.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.greatest("score", F.lit(0.0)).alias("nearness"))
    isolated = asked.join(reached, "vec_id", "left").withColumn("nearness", F.coalesce("nearness", F.lit(0.0))).where(
        F.col("nearness") < nearness)
    return ranked(found.drop("rank").unionByName(compared(isolated)))

"""How quality filters interact: what each removes in every order they can be applied in.

Documents are read as a stream of their files. Which filters a document fails
depends on its own text, but for copies: a document is one if a smaller id has
the same text, which may arrive later. Each text's smallest id so far is
therefore kept as state. When a smaller one arrives, the document that was first
until then is counted again as a copy and its earlier count is taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.lineage import checkpointed
from vitrine.sources import table_path
from vitrine.streaming.streams import read_feed

# The filters by letter, and the bit that each has among the filters a document fails:
# A under 200 words, B under half of the words distinct, C over 2 % capitals, D special characters, E a copy.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = FILTERS["E"]
LEAST_WORDS = 200
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPECIAL = b"#$%&*|"
LAST_ID = (1 << 63) - 1

COUNTED = ["part", "failed", "good", "toxic"]
CHANGES = "part string, failed int, good boolean, toxic boolean, change long"
FIRSTS = "text_key binary, failed int, first struct<doc_id: long, part: string, good: boolean, toxic: boolean>, batch long"


def failed_filters(text: str) -> int:
    """Bits of the filters that a text fails by itself, all but the one on copies."""
    plain = text.encode()
    words = plain.split()
    return ((len(words) < LEAST_WORDS) * FILTERS["A"]
            | (100 * len(set(words)) < 50 * len(words)) * FILTERS["B"]
            | (100 * (len(plain) - len(plain.translate(None, CAPITALS))) > 2 * len(text)) * FILTERS["C"]
            | (len(plain.translate(None, SPECIAL)) < len(plain)) * FILTERS["D"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, parts, texts = batch.columns
        plain = [t.as_py() or "" for t in texts]
        yield pa.RecordBatch.from_arrays(
            [ids, parts, pa.array([xxhash.xxh3_128_digest(t.encode()) for t in plain], pa.binary()),
             pa.array([failed_filters(t) for t in plain], pa.int32())], ["doc_id", "part", "text_key", "failed"])


def _documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What counts of each document: its part, text key, failed filters and labels, but not its text."""
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    described = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _described, "doc_id long, part string, text_key binary, failed int")
    return described.join(marks, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "part", "text_key", "failed",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def _moved(changed: DataFrame, who: str, no_copy: int) -> DataFrame:
    """Changes that make the documents ``who`` no copies (1), or copies again (-1)."""
    at = lambda failed, change: F.struct(failed.alias("failed"), F.lit(change).cast("bigint").alias("change"))
    both = F.explode(F.array(at(F.col("failed"), no_copy), at(F.col("failed").bitwiseOR(F.lit(COPY)), -no_copy)))
    return changed.where(F.col(who).isNotNull()).select(f"{who}.*", both.alias("at")).select(
        "part", "at.failed", "good", "toxic", "at.change")


def count_failures(spark: SparkSession, tables_dir: str, labels: DataFrame, folder: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Documents under ``tables_dir`` per part, failed filters and labels, up to the last file present.

    Every micro-batch adds to ``folder`` the texts whose first document it
    brought and the changes it makes to the counts. It reads only what earlier
    ones wrote and replaces what it wrote itself when it is repeated, so a stopped
    run goes on where it was, and a later run adds the files that are new. The
    texts' state takes some 50 bytes a text and is read once per micro-batch: use
    few large ones.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        documents = checkpointed(_documents(batch, labels))
        new = documents.groupBy("text_key", "failed").agg(F.min(F.struct("doc_id", "part", "good", "toxic")).alias("first"))
        before = spark.createDataFrame([], FIRSTS) if batch_id == 0 else spark.read.schema(FIRSTS).parquet(f"{folder}/firsts")
        known = before.where(F.col("batch") < batch_id).groupBy("text_key").agg(F.min("first").alias("before"))
        changed = checkpointed(new.join(known, "text_key", "left").where(
            "before IS NULL OR first.doc_id < before.doc_id"))
        changed.select("text_key", "failed", "first").write.mode("overwrite").parquet(f"{folder}/firsts/batch={batch_id}")
        copies = documents.select("part", F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), "good", "toxic",
                                  F.lit(1).cast("bigint").alias("change"))
        copies.unionByName(_moved(changed, "first", 1)).unionByName(_moved(changed, "before", -1)).groupBy(*COUNTED).agg(
            F.sum("change").alias("change")).write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    docs = read_feed(spark, tables_dir, "documents", files_per_batch, "doc_id long, text string, source string")
    docs.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(add).trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.schema(CHANGES).parquet(f"{folder}/counts").groupBy(*COUNTED).agg(
        F.sum("change").alias("documents")).where("documents <> 0")


def interactions(failures: DataFrame) -> DataFrame:
    """What each filter removes in each order of all filters, per part, from the counts of failures.

    One row per part, filter_order and step (from 1) counts the documents that
    are kept after the step, removed by it, redundant (fail it, but were removed
    before), unique_fails (fail no other filter), good_lost and toxic_lost
    (labelled ones among the removed), and shapley (those the step's filter
    removes, summed over all orders).
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(order, i + 1, FILTERS[letter], sum(FILTERS[x] for x in order[:i]))
             for order in orders for i, letter in enumerate(order)]
    places = sorted({(own, before) for *_, own, before in steps})
    place = F.explode(F.array(*[F.struct(F.lit(o).alias("own"), F.lit(b).alias("before")) for o, b in places]))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    count = lambda what, n="documents": F.coalesce(F.sum(F.when(what, F.col(n))), F.lit(0)).cast("bigint")
    counts = failures.select("*", place.alias("at")).select("*", "at.*").withColumn(
        "shares", F.expr(f"documents * {len(orders)} div greatest(bit_count(failed), 1)")).groupBy("part", "own", "before").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        count(fails, "shares").alias("shapley"))
    every = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return counts.join(every, ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(spark: SparkSession, tables_dir: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Interactions of the filters over all documents under ``tables_dir``, read in about ``batches`` micro-batches.

    Parts are the documents' sources. ``labels`` (doc_id, quality, toxic) marks
    good and toxic documents; state and counts are kept in ``folder``.

    A NULL text counts as empty and a NULL source as part ``""``. Of rows that
    repeat an id and text one counts as the first, the others as copies; rows
    without an id come after all others. An empty table gives an empty result.
    """
    files = len(spark.read.parquet(table_path(tables_dir, "documents")).inputFiles())
    return interactions(count_failures(spark, tables_dir, labels, folder, -(-files // batches)))

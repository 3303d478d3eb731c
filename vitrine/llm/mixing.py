"""Mixing text sources to target weights by weighted sampling without replacement.

Each source gets a token budget. Whole passes over a source ("epochs") are taken
first; what remains of its budget is filled by an Efraimidis-Spirakis sample:
every document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until the budget is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.totals import uniform, with_running_total
from vitrine.plans.lineage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
MARKUP = "0123456789|<>{}[]=_*#\\/"
WEIGHT_LEVELS = 10


def word_count(text: str) -> F.Column:
    """Words of a text column, separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def prose_share(text: str) -> F.Column:
    """Quality weight in [0.1, 1]: the share of characters that are not digits, markup or table rules."""
    kept = F.length(F.translate(text, MARKUP, "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(kept, F.lit(0.1)), F.lit(0.1))


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (source_key, source_size, weight).

    The targets share out the sum of all sizes in proportion to ``weight``; none
    exceeds ``max_epochs`` times its source's size, and what a capped source
    cannot take is shared among the others by weight until nothing is left over.

    With L words per unit of weight a source takes least(cap, L * weight).
    Capping any sources that come first in order of cap / weight and sharing the
    rest gives a lower bound for L; the right number of capped sources gives L
    itself, so L is the largest of these bounds. Weights must be positive and
    ``max_epochs`` at least 1.
    """
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "source_key")
    capped = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_level", (F.sum("source_size").over(everyone) - capped) / open_weight)
        .withColumn("target", F.least(F.col("_cap"), F.max("_level").over(everyone) * F.col("weight")))
        .drop("_cap", "_level")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, ordered by code point with NULL last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Words the mix takes of each document (doc_id, text, source).

    Returns one row per document: doc_id, source, size, source_size, target (of
    its source), ``copies`` and ``taken``, the words of all copies. A document
    is copied once for every full epoch and once more if it is in the sample
    that fills the rest of the budget. The document at the edge of the budget is taken if at least half of
    it fits, so a source misses its target by at most half a document.

    A NULL source is a source of its own, NULL texts have size 0 and take
    nothing, rows that repeat a doc_id are taken or left separately, and an
    empty table gives an empty result. The same rows and ``seed`` always give
    the same mix.
    """
    sized = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        word_count("text").alias("size"), prose_share("text").alias("_weight"),
    ).withColumn("_key", -F.log(uniform(seed, F.col("doc_id"))) / F.col("_weight")))
    level = F.ceil(F.col("_weight") * WEIGHT_LEVELS)
    totals = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"), F.array(*[
        F.count(F.when(level == i, True)) / F.count(F.lit(1)) for i in range(1, WEIGHT_LEVELS + 1)]).alias("_levels"))
    targets = checkpointed(source_targets(cycled_weights(totals, weights), max_epochs).drop("weight", "source"))

    # The share of the source's documents expected before a key: it spreads them evenly, whatever their weights.
    later = sum(F.col("_levels")[i - 1] * F.exp(-F.col("_key") * (i / WEIGHT_LEVELS)) for i in range(1, WEIGHT_LEVELS + 1))
    placed = checkpointed(sized.join(targets.select("source_key", "_levels"), "source_key").select(
        *sized.columns, F.greatest(1 - later, F.lit(0.0)).alias("_place")))
    drawn = with_running_total(placed, "source_key", "_place", "doc_id", "size", "_upto")
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.col("target") - epochs * F.col("source_size")
    sampled = (F.col("_upto") - F.col("size") / 2 <= rest) & (rest > 0)
    return drawn.join(targets, "source_key").select(
        "doc_id", "source", "size", "source_size", "target", (epochs + sampled.cast("int")).cast("int").alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as :func:`mix_sources` takes them.

    Rows that repeat a doc_id, NULL included, are taken equally often.
    """
    mix = mix_sources(docs, weights, max_epochs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # Numbered names can't clash with those added here.
    numbered = [f"column {i}" for i in range(len(docs.columns))]
    own_id = F.col(f"`{numbered[docs.columns.index('doc_id')]}`")
    return docs.toDF(*numbered).join(mix, own_id.eqNullSafe(F.col("doc_id"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*numbered).toDF(*docs.columns)

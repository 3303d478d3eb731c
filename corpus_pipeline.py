"""Cleaning, mixing and sharding a corpus of documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is stored
before the next stage reads it. Run it again with the folder of a failed run to go
on after that run's last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import contamination, mixing, near_duplicates, sharding, toxicity
from vitrine.llm.jobs import corpus_table
from vitrine.plans.lineage import run_dir
from vitrine.plans.tables import path_exists


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't read as toxic to a model learned from the labelled ones."""
    model = toxicity.learn_toxicity(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % the same."""
    return near_duplicates.deduplicated(docs, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.decontaminated(docs, corpus_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for: some not at all, some up to three times."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.sharded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept in ``folder``, by default a new shared one."""
    docs, folder = corpus_table(spark, tables_dir, "documents"), folder or run_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, tables_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""One function per corpus table: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (archives, contamination, filter_audit, languages, licences, mixing, near_duplicates, neighbours,
                         sharding, tokens, toxicity, url_filters)
from vitrine.plans.lineage import run_dir
from vitrine.sources import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> F.Column:
    """Fixed fold of a document, from its id written in digits."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record."""
    index = archives.write_archives(corpus_table(spark, tables_dir, "pages"), run_dir(spark, "page-archives"))
    return archives.read_records(index, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.find_licences(corpus_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2 and 1 in turn takes of each document."""
    return mixing.mix_sources(corpus_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards."""
    return sharding.assign_shards(corpus_table(spark, tables_dir, "documents"), shards=40)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens under the 32k SentencePiece model in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(corpus_table(spark, tables_dir, "documents"), model)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 85 % the same."""
    return near_duplicates.near_duplicates(corpus_table(spark, tables_dir, "documents"), threshold=0.85)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to each fiftieth vector, among all others."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds; the third is held out."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold(3) != 1))
    return docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
                       toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; the last is held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    return languages.identify_languages(docs, docs.where(_fold(4) != 2)).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "cross_entropy", "usual")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it is."""
    return contamination.contaminated(corpus_table(spark, tables_dir, "documents"),
                                      corpus_table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they can be applied in."""
    return filter_audit.audit_filters(spark, tables_dir, corpus_table(spark, tables_dir, "labels"),
                                      run_dir(spark, "filter-audit"))


# Addresses whose pages are allowed or blocked whatever their host's reputation.
URL_RULES = (
    url_filters.Rule("allow", "org", "/"),
    url_filters.Rule("block", "example.org", "/es/"),
    url_filters.Rule("block", "example.org", "/en/1"),
    url_filters.Rule("allow", "com", "/fr/"),
    url_filters.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its host's labelled pages.

    A page's path ends in the id of the document taken from it, whose labels
    tell whether the page was bad: toxic or of low quality.
    """
    pages, labels = corpus_table(spark, tables_dir, "pages"), corpus_table(spark, tables_dir, "labels")
    _, path = url_filters.host_and_path(F.col("url"))
    known = labels.groupBy(F.col("doc_id").alias("document")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    document = F.expr("try_cast(nullif(regexp_extract(path, '/([0-9]+)[^/0-9]*/?$', 1), '') AS bigint)")
    outcomes = pages.select("page_id", "url", path.alias("path")).withColumn("document", document).join(
        known, "document", "left")
    return url_filters.judge_pages(outcomes, URL_RULES)

"""Lineage cuts and job output locations on shared storage.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
publish tables write them, under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage visible to every
executor. A session that leaves it unset uses a folder inside its warehouse
directory, which executors share as well; nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for intermediate and published data."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints").rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return it with its lineage cut."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/vitrine-runs/{job}/{uuid.uuid4().hex}"

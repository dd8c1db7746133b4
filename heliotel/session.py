"""Shared folders for materialized results, stores and streaming checkpoints.

Jobs that cut lineage or write tables use the cluster's shared folder named by
``spark.checkpoint.dir``.  Only a local session without that setting (tests, a
laptop) gets a fresh private folder; on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="heliotel-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def prepare_stream(spark: SparkSession) -> None:
    """Settings for the session of one stream, which Spark keeps apart from the caller's; no result depends on them.

    Wide expressions are compiled in small methods: the JVM interprets methods of over 8,000 bytes for every line.
    Small micro-batches are still written by all cores, as each date has its own file.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32KB")


def spread(rows: DataFrame) -> DataFrame:
    """Deals rows evenly over all cores; a single arriving file would otherwise be parsed by a single task."""
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)

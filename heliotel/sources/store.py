"""The stored time-series tables: Parquet folders, one per table, appended by loads.

What a load writes belongs to a batch.  Readers only see batches that have been published,
so the rows of one batch appear in all its tables at once, and what a stopped run left
behind never shows.  Within a batch, tables are partitioned by ``date`` of ``Time``, so
a new-row check reads only the dates it needs.  Appends are by column name.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PARTITION_COLUMN = "date"
# Holds an empty file for each published batch.
PUBLISHED = "_published"


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def _place(spark: SparkSession, path: str):
    """A path and the file system that it lies on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_batch() -> str:
    return f"b{uuid.uuid4().hex[:16]}"


def publish(spark: SparkSession, store: str, batch: str) -> None:
    """Makes the rows of a batch visible in all tables, in one step."""
    path, system = _place(spark, f"{table_path(store, PUBLISHED)}/{batch}")
    system.create(path, False).close()


def published(spark: SparkSession, store: str) -> list[str]:
    path, system = _place(spark, table_path(store, PUBLISHED))
    return [f.getPath().getName() for f in system.listStatus(path)] if system.exists(path) else []


def latest_batch(spark: SparkSession, store: str, prefix: str) -> str | None:
    """The published batch whose name is the last of those that start with ``prefix``."""
    return max((name for name in published(spark, store) if name.startswith(prefix)), default=None)


def read_batch(spark: SparkSession, store: str, name: str, batch: str) -> DataFrame:
    """What one batch wrote to a table, without looking at the others."""
    return spark.read.parquet(f"{table_path(store, name)}/batch={batch}")


def remove_batch(spark: SparkSession, store: str, name: str, batch: str) -> None:
    """Removes what one batch wrote to a table; only for batches that the caller made itself."""
    path, system = _place(spark, f"{table_path(store, name)}/batch={batch}")
    system.delete(path, True)


def read_stored(spark: SparkSession, store: str, name: str, dated: bool = False) -> DataFrame | None:
    """The published rows of a table, or None when it has never been written (a missing table is empty).

    With ``dated`` it keeps its partition column, by which a new-row check leaves out
    the dates that a batch doesn't touch.
    """
    # Batches are listed before files, so a batch published meanwhile is left out whole.
    batches = published(spark, store)
    try:
        df = spark.read.parquet(table_path(store, name))
    except AnalysisException:
        return None
    df = df.where(F.col("batch").isin(batches)).drop("batch")
    return df if dated else df.drop(PARTITION_COLUMN)


def append_table(df: DataFrame, store: str, name: str, batch: str | None = None) -> None:
    """Appends rows by column name, partitioned by their ``date``, which is that of ``Time`` if not given.

    Without a ``batch`` to publish later they are visible at once.
    """
    dated = "Time" in df.columns and PARTITION_COLUMN not in df.columns
    out = df.withColumn(PARTITION_COLUMN, F.to_date("Time")) if dated else df
    if PARTITION_COLUMN in out.columns:
        # Rows of a date are gathered, or every task would write a file for every date; busy dates are split again.
        writer = out.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN)
    else:
        writer = out.write.mode("append")
    own = batch or new_batch()
    writer.parquet(f"{table_path(store, name)}/batch={own}")
    if not batch:
        publish(df.sparkSession, store, own)


def append_tables(tables: dict[str, DataFrame], store: str, batch: str) -> None:
    """Appends to several tables at once, so that one small table after the other doesn't leave most cores idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        for done in [pool.submit(append_table, df, store, name, batch) for name, df in tables.items()]:
            done.result()


def append_rejected(rejected: DataFrame, store: str, name: str, batch: str | None = None) -> None:
    """Appends rejected lines (feed, path, line_no, reasons) that the table doesn't hold yet.

    With a ``date`` of arrival they are only compared with lines that arrived on the same dates.
    """
    known = read_stored(rejected.sparkSession, store, name, dated=True)
    if known is not None:
        if PARTITION_COLUMN in rejected.columns and PARTITION_COLUMN in known.columns:
            known = known.where(F.col(PARTITION_COLUMN).isin([r[0] for r in rejected.select(PARTITION_COLUMN).distinct().collect()]))
        # Meter responses are rejected whole, without a line number.
        known = known.select(F.col("path").alias("_path"), F.col("line_no").alias("_line"))
        rejected = rejected.join(known, (F.col("path") == F.col("_path")) & F.col("line_no").eqNullSafe(F.col("_line")), "left_anti")
    append_table(rejected, store, name, batch)


def write_clean_csv(df: DataFrame, folder: str, by: str = "device_id") -> None:
    """Writes ``Time,Data`` CSV files with a header and no index column, one folder per ``by``.

    Files are added to ``folder``; nothing already there is replaced.

    Time is written as ``yyyy-MM-ddTHH:mm:ss``; Data as its shortest exact decimal
    text, empty when null.
    """
    from heliotel.functions.times import format_iso

    out = df.select(by, format_iso(F.col("Time")).alias("Time"),
                    F.col("Data").cast("string").alias("Data"))
    # One writer task per device and day: a busy device never writes from a single task.
    (out.repartition(by, F.substring("Time", 1, 10)).write.mode("append").partitionBy(by)
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(folder))


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads files written by :func:`write_clean_csv` back with their types."""
    df = (spark.read.option("header", True).option("nullValue", "")
          .schema("Time STRING, Data DOUBLE, device_id STRING").csv(folder))
    return df.select("device_id", F.regexp_replace("Time", "T", " ").cast("timestamp_ntz").alias("Time"),
                     "Data")


"""Finds damaged records of web archives by comparing hash trees of two replicas.

The records of an archive file are hashed, then the hashes of each range of offsets, then
groups of neighbouring ranges, up to the root of the file.  Two replicas first compare
roots; only below those that differ are further hashes read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotel.llm.texts import stored
from heliotel.session import work_folder

RANGE_BITS, FAN_BITS, LEVELS = 16, 4, 5
PAGES_PER_ARCHIVE = 500


def archive_index(pages: DataFrame) -> DataFrame:
    """Lays out web pages as response records of archive files: archive, offset, size, sha256, page_id.

    Pages are filed by page_id, 500 to a file.  Missing addresses and pages are written as empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.encode(F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                             F.lit("\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n")), "UTF-8")
    record = F.concat(head, body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    before = Window.partitionBy("archive").orderBy("page_id", "sha256").rowsBetween(Window.unboundedPreceding, -1)
    number = F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1))
    return (pages.select(F.format_string("pages-%08d.warc", number).alias("archive"), "page_id",
                         F.octet_length(record).cast("bigint").alias("size"), F.sha2(record, 256).alias("sha256"))
            .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .select("archive", "offset", "size", "sha256", "page_id"))


def hash_tree(index: DataFrame) -> DataFrame:
    """The stored tree over records (archive, offset, sha256): archive, node, hash and level.

    Level 0 has a node for each range of 64 KiB, each next one for 16 nodes below it.  A node hashes
    what stands below it in order, with its place, so records can't trade places unnoticed.
    """
    joined = lambda place, value: F.sha2(F.array_join(F.array_sort(F.collect_set(
        F.concat_ws(":", F.lpad(F.col(place).cast("string"), 20, "0"), value))), ","), 256).alias("hash")
    path = work_folder(index.sparkSession, "hash-tree")
    level = (index.withColumn("node", F.shiftright("offset", RANGE_BITS)).groupBy("archive", "node").agg(joined("offset", "sha256")))
    for number in range(LEVELS + 1):
        level.write.parquet(f"{path}/level={number}")
        level = (index.sparkSession.read.schema(level.schema).parquet(f"{path}/level={number}")
                 .withColumn("below", F.col("node")).withColumn("node", F.shiftright("node", FAN_BITS))
                 .groupBy("archive", "node").agg(joined("below", "hash")))
    return index.sparkSession.read.parquet(path)


def damaged_records(index: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given as (archive, offset, sha256).

    Returns archive, offset, sha256, replica_sha256 and state: ``changed``, ``missing`` (from the
    replica) or ``added``.  A record that is listed twice counts once.  Where an offset is listed with
    several hashes, each is compared with each of the other side, and every pair that differs is reported.
    """
    # Stored, as records are hashed when the index is read, and suspect ranges are read again.
    index, replica = (stored(t.select("archive", "offset", "sha256"), "record-hashes") for t in (index, replica))
    trees = hash_tree(index), hash_tree(replica)
    suspects = None
    for number in range(LEVELS, -1, -1):
        own, other = (t.where(F.col("level") == number).drop("level") for t in trees)
        if suspects is not None:
            above = suspects.withColumnRenamed("node", "above")
            own, other = (t.withColumn("above", F.shiftright("node", FAN_BITS)).join(above, ["archive", "above"], "left_semi")
                          .drop("above") for t in (own, other))
        # Stored, as both replicas and the next level read it.
        suspects = stored(own.join(other.withColumnRenamed("hash", "other"), ["archive", "node"], "full")
                          .where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node"), "differing-nodes")
    records = [t.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(suspects, ["archive", "node"], "left_semi")
               .drop("node").distinct() for t in (index, replica)]
    own, other = records
    state = F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("sha256").isNull(), "added").otherwise("changed")
    return (own.join(other.withColumnRenamed("sha256", "replica_sha256"), ["archive", "offset"], "full")
            .where(~F.col("sha256").eqNullSafe(F.col("replica_sha256"))).withColumn("state", state))

"""File selection over landed files: by extension, newest per device and by routing prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import base_name
from heliotel.sources.daq import daq_table_of


def landed_files(lines: DataFrame) -> DataFrame:
    """Distinct files of a line table: device_id, path, modified_at."""
    return lines.select("device_id", "path", "modified_at").dropDuplicates(["path"])


def select_files(lines: DataFrame, contains: str, pick: str = "all") -> DataFrame:
    """Files whose lower-cased base name contains ``contains``.

    ``pick='last'`` keeps, per device, only the matching file with the greatest path.
    """
    files = landed_files(lines).filter(F.lower(base_name(F.col("path"))).contains(contains.lower()))
    if pick == "all":
        return files
    if pick != "last":
        raise ValueError("pick must be 'all' or 'last'")
    best = files.groupBy("device_id").agg(F.max("path").alias("path"))
    return files.join(best, ["device_id", "path"]).select("device_id", "path", "modified_at")


def newest_file(lines: DataFrame, contains: str = "_") -> DataFrame:
    """Per device, the matching file with the greatest modified_at, ties by greatest path."""
    files = landed_files(lines).filter(base_name(F.col("path")).contains(contains))
    best = files.groupBy("device_id").agg(
        F.max_by(F.struct("path", "modified_at"), F.struct("modified_at", "path")).alias("f"))
    return best.select("device_id", "f.path", "f.modified_at")


def route_files(lines: DataFrame) -> DataFrame:
    """Each logger export file with the table its name prefix routes it to (null if none)."""
    return landed_files(lines).withColumn("daq_table", daq_table_of(F.col("path")))

"""Access to the landed and stored tables of a telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("engine_lines", "weather_lines", "irradiance_lines", "daq_lines", "dish_log_lines")
TABLES = LANDED_TABLES + ("sites", "devices", "board_messages", "tracker_commands",
                          "encoder_counts", "irradiance_store", "meter_responses")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

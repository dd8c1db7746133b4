"""Jobs over landed production-meter responses: readings, local times and counter deltas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.times import epoch_to_local, epoch_to_utc_wall, utc_wall_to_instant
from heliotel.plans import feeds
from heliotel.session import work_folder
from heliotel.sources import meter
from heliotel.sources.store import append_rejected, append_table, read_stored
from heliotel.sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _readings(spark, folder) -> DataFrame:
    return feeds.meter_readings(_t(spark, folder, "meter_responses"), _t(spark, folder, "devices"),
                                _t(spark, folder, "sites"))


def meter_readings_flatten(spark: SparkSession, folder: str, first_only: bool = True) -> DataFrame:
    """Value and reading time of the first meter of each response (or of every meter)."""
    r = meter.all_readings(_t(spark, folder, "meter_responses")).filter(
        F.col("ok") & F.col("reading_no").isNotNull())
    if first_only:
        r = r.filter(F.col("reading_no") == 0)
    return r.select("path", "device_id", "reading_no", "value", "read_at")


def meter_epoch_to_local(spark: SparkSession, folder: str) -> DataFrame:
    """Reading epochs of each response as UTC instants and site-local wall clocks."""
    first = meter.all_readings(_t(spark, folder, "meter_responses")).filter(
        (F.col("reading_no") == 0) & F.col("read_at").isNotNull())
    zones = feeds.site_zones(_t(spark, folder, "devices"), _t(spark, folder, "sites"))
    return (first.join(zones.select("device_id", "time_zone"), "device_id", "left")
            .select("path", "device_id", "read_at",
                    utc_wall_to_instant(epoch_to_utc_wall(F.col("read_at"))).alias("utc"),
                    epoch_to_local(F.col("read_at"), F.col("time_zone")).alias("local")))


def meter_counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Production since the previous reading for every meter reading, negatives kept."""
    return feeds.counter_deltas(_readings(spark, folder)).select(
        "device_id", "Time", "power_produced", "delta")


def meter_delta_from_stored(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Readings fetched from ``cutoff`` on, minus the latest reading fetched before it.

    Without a cutoff, the midpoint of the fetch times is used.
    """
    r = _readings(spark, folder)
    if cutoff is None:
        row = r.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))).first()
        if row[0] is None:
            return r.select("device_id", "Time", "power_produced", F.lit(None).cast("bigint").alias("delta"))
        cutoff_col = F.timestamp_micros(F.lit((row[0] + row[1]) // 2))
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    stored = r.filter(F.col("fetched_at") < cutoff_col)
    batch = r.filter(F.col("fetched_at") >= cutoff_col)
    return feeds.delta_from_stored(batch, stored).select("device_id", "Time", "power_produced", "delta")


def load_meter_responses(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Meter-table rows from landed responses, appended to ``store``; stored deltas are never rewritten.

    New readings (keys absent from the table) get deltas against the previous
    reading in time order, the stored ones included.
    """
    store = store or work_folder(spark, "store")
    stored = read_stored(spark, store, "meter")
    readings = _readings(spark, folder).select("device_id", "Time", "power_produced")
    if stored is not None:
        readings = readings.join(stored.select("device_id", "Time"), ["device_id", "Time"], "left_anti")
        history = stored.select("device_id", "Time", "power_produced").withColumn("_stored", F.lit(True))
        both = history.unionByName(readings.withColumn("_stored", F.lit(False)))
    else:
        both = readings.withColumn("_stored", F.lit(False))
    deltas = feeds.counter_deltas(both, out="power_produced_latest").filter(~F.col("_stored"))
    rows = deltas.select("device_id", "Time", "power_produced", F.lit(None).cast("int").alias("battery_level"),
                         "power_produced_latest")
    path = work_folder(spark, "meter-batch")
    rows.write.parquet(path)
    batch = spark.read.parquet(path)
    append_table(batch, store, "meter")
    rejected = feeds.meter_rejected(_t(spark, folder, "meter_responses"), _t(spark, folder, "devices"),
                                    _t(spark, folder, "sites"))
    append_rejected(rejected, store, "meter_rejected")
    return batch


def daily_energy_per_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per meter and local day from counter deltas; restarts counted, not added."""
    d = feeds.counter_deltas(_readings(spark, folder))
    return d.groupBy("device_id", F.to_date("Time").alias("day")).agg(
        F.sum(F.when(F.col("delta") >= 0, F.col("delta"))).cast("bigint").alias("energy_wh"),
        F.count(F.when(F.col("delta") < 0, 1)).alias("resets"),
        F.count(F.lit(1)).alias("readings"))

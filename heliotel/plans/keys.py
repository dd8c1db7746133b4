"""Jobs about the keys under which readings are stored: UTC instead of the wall clock, and precision."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.times import epoch_to_utc_wall, time_key, utc_wall_to_instant, zoned_to_utc_wall
from heliotel.plans import feeds
from heliotel.session import work_folder
from heliotel.sources import daq, engine, irradiance, weather
from heliotel.sources.landed import first_in_file_order
from heliotel.sources.store import append_rejected, append_table, read_stored
from heliotel.sources.tables import read_table

PRECISIONS = ["microsecond", "second", "minute"]


# ---------------------------------------------------------------- UTC keys

def weather_by_utc(lines: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of weather exports: the first valid reading per device and UTC second."""
    readings = weather.weather_readings(lines, "microsecond").join(zones, "device_id", "left").withColumn(
        "_utc", time_key(zoned_to_utc_wall(F.col("Time"), F.col("time_text"), F.col("time_zone"))))
    rows = first_in_file_order(readings.where("valid and _utc is not null"), ["device_id", "_utc"])
    no_zone = F.when(F.col("valid"), F.array(F.lit("Time:zone"))).otherwise(F.col("reasons"))
    rejected = readings.where("not valid or _utc is null").select(
        F.lit("weather").alias("feed"), "path", "line_no", no_zone.alias("reasons"))
    return rows.select("device_id", "_utc", "Time", "path", *weather.WEATHER_COLUMNS), rejected


def meters_by_utc(responses: DataFrame, devices: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of meter responses: the first usable reading per device and epoch."""
    usable = feeds.meter_checks(responses, devices, sites).where("has_reading and value is not null and Time is not null")
    rows = first_in_file_order(usable.withColumn("_utc", epoch_to_utc_wall(F.col("read_at"))),
                               ["device_id", "_utc"], ["fetched_at", "path"])
    return (rows.select("device_id", "_utc", "Time", "path", F.col("value").alias("power_produced")),
            feeds.meter_rejected(responses, devices, sites))


def append_by_utc(rows: DataFrame, store: str, name: str) -> None:
    """Appends the rows whose device and UTC second the table doesn't hold; only dates of the batch are read."""
    spark = rows.sparkSession
    path = work_folder(spark, f"{name}-batch")
    rows.select("*", utc_wall_to_instant(F.col("_utc")).alias("utc"), F.to_date("_utc").alias("date")).drop("_utc").write.parquet(path)
    batch = spark.read.parquet(path)
    known = read_stored(spark, store, name, dated=True)
    if known is not None:
        first, last = batch.agg(F.min("date"), F.max("date")).first()
        batch = batch.join(known.where(F.col("date").between(F.lit(first), F.lit(last))).select("device_id", "utc"),
                           ["device_id", "utc"], "left_anti")
    append_table(batch, store, name)


def load_readings_by_utc(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Loads weather and meter readings under their UTC instant, so that both passes of a repeated hour are kept.

    Returns the stored readings: feed, device_id, utc, Time (the wall clock) and path.
    """
    store = store or work_folder(spark, "store")
    t = lambda name: read_table(spark, folder, name)
    devices, sites = t("devices"), t("sites")
    zones = feeds.site_zones(devices, sites).select("device_id", "time_zone")
    loads = {"weather": weather_by_utc(t("weather_lines"), zones), "meter": meters_by_utc(t("meter_responses"), devices, sites)}
    for feed, (rows, rejected) in loads.items():
        append_by_utc(rows, store, f"{feed}_utc")
        append_rejected(rejected, store, f"{feed}_utc_rejected")
    return reduce(DataFrame.unionByName, (
        read_stored(spark, store, f"{feed}_utc").select(F.lit(feed).alias("feed"), "device_id", "utc", "Time", "path") for feed in loads))


# ---------------------------------------------------------------- key precision

def merged_by_precision(readings: DataFrame) -> DataFrame:
    """How many keys each precision leaves of readings (target, device_id, Time, values).

    ``values`` is a hash of all stored values.  Readings are first counted per full time, so
    that only distinct times are looked at once for each precision.
    """
    exact = readings.groupBy("target", "device_id", "Time").agg(
        F.count("*").alias("n"), F.min("values").alias("lo"), F.max("values").alias("hi"))
    cut = F.array(*(F.struct(F.lit(p).alias("precision"), time_key(F.col("Time"), p).alias("key")) for p in PRECISIONS))
    keys = (exact.select("target", "device_id", "n", "lo", "hi", F.explode(cut).alias("k"))
            .groupBy("target", "k.precision", "device_id", "k.key")
            .agg(F.sum("n").alias("n"), (F.min("lo") != F.max("hi")).alias("differs")))
    return keys.groupBy("target", "precision").agg(
        F.sum("n").alias("lines"), F.count("*").alias("keys"), F.count_if("differs").alias("differing"))


def key_precision_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings each precision of the time key would merge, to choose the one that loads use."""
    t = lambda name: read_table(spark, folder, name)

    def valid(readings: DataFrame, target: str, columns: list) -> DataFrame:
        values = F.xxhash64(*columns, F.array(*(F.isnull(c) for c in columns)))
        return readings.where("valid").select(F.lit(target).alias("target"), "device_id", "Time", values.alias("values"))

    scans = daq.daq_scans(t("daq_lines"), "microsecond")
    parts = [
        valid(engine.engine_readings(engine.engine_export_lines(t("engine_lines")), "microsecond"), "engine",
              [F.col(n) for n, _ in engine.ENGINE_COLUMNS]),
        valid(weather.weather_readings(t("weather_lines"), "microsecond"), "weather", [F.col(n) for n in weather.WEATHER_COLUMNS]),
        valid(irradiance.irradiance_readings(t("irradiance_lines"), "microsecond"), "pyro", [F.col("Data")]),
        *(valid(scans.where(F.col("daq_table") == table), table, [daq.channel(n) for n in names])
          for table, names in daq.DAQ_CHANNELS.items()),
    ]
    return merged_by_precision(reduce(DataFrame.unionByName, parts))

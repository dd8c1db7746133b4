"""Loads of every feed: parse, validate, keep the first reading per key, skip stored keys.

Each load returns ``(rows, rejected)``: rows ready to append to the feed's table
and the invalid data lines with their reasons.  The plan is lazy: scan, parse,
one shuffle for the first-per-key rule and one for the new-row anti-join, which
share the ``(device_id, Time)`` partitioning.  ``precision`` says how much of the time
counts as key: ``microsecond``, ``second`` or ``minute``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.times import epoch_to_local
from heliotel.operators.incremental import new_rows
from heliotel.operators.sequences import day_chunk, neighbour_value
from heliotel.sources.daq import daq_rows
from heliotel.sources.dish import dish_rows
from heliotel.sources.engine import engine_rows
from heliotel.sources.irradiance import irradiance_rows
from heliotel.sources.landed import first_in_file_order
from heliotel.sources.meter import first_readings
from heliotel.sources.weather import weather_rows


def load_engine_exports(lines: DataFrame, stored: DataFrame | None = None, precision: str = "second"):
    rows, rejected = engine_rows(lines, precision)
    return new_rows(rows, stored, precision=precision), rejected


def load_weather_exports(lines: DataFrame, stored: DataFrame | None = None, precision: str = "second"):
    rows, rejected = weather_rows(lines, precision)
    return new_rows(rows, stored, precision=precision), rejected


def load_irradiance_exports(lines: DataFrame, stored: DataFrame | None = None, precision: str = "second"):
    rows, rejected = irradiance_rows(lines, precision)
    return new_rows(rows.select("device_id", "Time", "Data"), stored, precision=precision), rejected


def load_daq_exports(lines: DataFrame, stored: DataFrame | None = None, precision: str = "second"):
    """Rows keep their ``daq_table``; ``stored`` (if any) holds ``daq_table, device_id, Time``."""
    rows, rejected = daq_rows(lines, precision)
    return new_rows(rows, stored, keys=("daq_table", "device_id", "Time"), precision=precision), rejected


def load_dish_logs(lines: DataFrame, stored: DataFrame | None = None):
    rows, rejected = dish_rows(lines)
    return new_rows(rows, stored), rejected


def site_zones(devices: DataFrame, sites: DataFrame) -> DataFrame:
    """device_id with its site's latitude, longitude and IANA time zone."""
    return (devices.select("device_id", "site_id", "link")
            .join(sites.select("site_id", "latitude", "longitude", "time_zone"),
                  "site_id", "left"))


def meter_checks(responses: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Every distinct response with its first reading, local ``Time`` and validity checks."""
    first = first_readings(responses)
    zones = site_zones(devices, sites).select("device_id", "time_zone")
    return (first.join(zones, "device_id", "left")
            .withColumn("Time", epoch_to_local(F.col("read_at"), F.col("time_zone"))))


def meter_readings(responses: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Usable readings: parsable body, a first element with a value and a time.

    Per (device_id, Time) the response with the least (fetched_at, path) counts.
    """
    checks = meter_checks(responses, devices, sites)
    ok = checks.filter(F.col("has_reading") & F.col("value").isNotNull() & F.col("Time").isNotNull())
    first = first_in_file_order(ok, ["device_id", "Time"], ["fetched_at", "path"])
    return first.select("device_id", "Time", F.col("value").alias("power_produced"),
                        "fetched_at", "path")


def meter_rejected(responses: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    checks = meter_checks(responses, devices, sites)
    reasons = F.array_sort(F.filter(F.array(
        F.when(~F.col("parses"), F.lit("parse")),
        F.when(F.col("parses") & ~F.col("has_reading"), F.lit("no_reading")),
        F.when(F.col("has_reading") & F.col("value").isNull(), F.lit("value")),
        F.when(F.col("has_reading") & F.col("Time").isNull(), F.lit("read_at"))),
        lambda x: x.isNotNull()))
    return (checks.select(F.lit("meter").alias("feed"), "path", F.lit(None).cast("int").alias("line_no"),
                          reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def counter_deltas(readings: DataFrame, value: str = "power_produced", out: str = "delta") -> DataFrame:
    """Adds ``out``: value minus the previous reading's value per device in Time order.

    Negative deltas (counter restarts) are kept; the first reading has null.
    """
    df = readings.withColumn("_day", day_chunk("Time"))
    df = neighbour_value(df, ["device_id"], "_day", ["Time"], value, "_prev")
    return df.withColumn(out, F.col(value) - F.col("_prev")).drop("_prev", "_day")


def delta_from_stored(batch: DataFrame, stored: DataFrame, value: str = "power_produced") -> DataFrame:
    """New readings minus the latest stored reading of the same device, whatever their time."""
    latest = (stored.groupBy("device_id")
              .agg(F.max_by(F.col(value), F.col("Time")).alias("_stored_value")))
    return (batch.join(latest, "device_id", "left")
            .withColumn("delta", F.col(value) - F.col("_stored_value")).drop("_stored_value"))

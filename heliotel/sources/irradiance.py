"""Pyranometer exports: header ``Date,Time,Data[,...]`` on line 1, then one reading per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import is_number, sorted_reasons
from heliotel.functions.times import combine_date_time, time_key
from heliotel.sources.landed import cell, data_lines, header_of, positions, rows_and_rejects

HEADER_LINE = 1


def split_commas(text):
    return F.split(text, ",", -1)


def irradiance_fields(lines: DataFrame) -> DataFrame:
    """Date, Time and Data text of each non-blank data line, columns found by header name."""
    headers = header_of(lines, HEADER_LINE, split_commas).select(
        "path", positions("raw_header", ["Date", "Time", "Data"]))
    data = data_lines(lines, HEADER_LINE).withColumn("fields", split_commas(F.col("text")))
    return data.join(headers, "path").select(
        "device_id", "path", "modified_at", "line_no",
        cell(0).alias("date_text"), cell(1).alias("time_text"), cell(2).alias("data_text"))


def irradiance_readings(lines: DataFrame, precision: str = "second") -> DataFrame:
    """Parsed readings with reasons: Time (cut to the precision), Data (null when empty)."""
    # The time has its own projection, so that it is parsed once and not for each of its parts.
    f = irradiance_fields(lines).withColumn("_parsed", combine_date_time(F.col("date_text"), F.col("time_text")))
    parsed = F.col("_parsed")
    data = F.col("data_text")
    empty = data.isNull() | (data == "")
    bad_data = ~empty & ~is_number(data)
    reasons = sorted_reasons((parsed.isNull(), "Time:type"), (bad_data, "Data:type"))
    return f.select("device_id", "path", "modified_at", "line_no",
                    time_key(parsed, precision).alias("Time"),
                    F.when(~empty & is_number(data), data.try_cast("double")).alias("Data"),
                    reasons.alias("reasons"), (parsed.isNotNull() & ~bad_data).alias("valid"))


def irradiance_rows(lines: DataFrame, precision: str = "second") -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): the first valid reading per (device_id, Time) in file order."""
    return rows_and_rejects(irradiance_readings(lines, precision), ["device_id", "Time"],
                            ["device_id", "Time", "Data", "modified_at", "path"], "pyro")

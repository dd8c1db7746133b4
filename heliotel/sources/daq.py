"""Thermocouple logger exports: 6 preamble lines, a header on line 7, then scans.

Files are routed to the three logger tables by the start of their base name.
Columns at 0-based positions 1 to 9 are kept: ``Date/Time`` and eight channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import NUMBER_CORE, base_name, is_number, normalize_header
from heliotel.functions.times import parse_trimmed, time_key, trimmed_time
from heliotel.sources.landed import LINE_KEYS, data_lines, header_of, rows_and_rejects

HEADER_LINE = 7
FIRST_KEPT, LAST_KEPT = 1, 9
# File name prefixes (exact case and spacing) and the table each feeds.
ROUTES = [("DAQ1", "daq1"), ("DAQ 2", "daq2"), ("DAQ 3", "daq3")]
# Stored channel columns of each logger table, in table order.
DAQ_CHANNELS = {
    "daq1": ["TC37_C", "TC41_C", "TC36_C", "TC39_C", "TC21_C", "TC30_C", "TC28_C", "TC23_C"],
    "daq2": ["TC26_C", "TC32_C", "TC29_C", "TC35_C", "TC44_C", "TC34_C", "TC42_C", "TC33_C"],
    "daq3": ["TC24_C", "TC27_C", "TC19_C", "TC20_C", "TC45_C", "TC43_C", "TC31_C", "TC25_C"],
}


def split_commas(text):
    return F.split(text, ",", -1)


def daq_table_of(path: Column) -> Column:
    name = base_name(path)
    expr = None
    for prefix, table in ROUTES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def daq_fields_long(lines: DataFrame) -> DataFrame:
    """One row per data line and kept position (1 to 9): raw header and field text."""
    headers = header_of(lines, HEADER_LINE, split_commas)
    data = data_lines(lines, HEADER_LINE).withColumn("fields", split_commas(F.col("text")))
    rec = data.join(headers, "path")
    pos = F.explode(F.sequence(F.lit(FIRST_KEPT), F.lit(LAST_KEPT))).alias("position")
    return (rec.select("device_id", "path", "line_no", "fields", "raw_header", pos)
            .select("device_id", "path", "line_no", "position",
                    F.get(F.col("raw_header"), F.col("position")).alias("header"),
                    F.get(F.col("fields"), F.col("position")).alias("field")))


def daq_scans(lines: DataFrame, precision: str = "second") -> DataFrame:
    """Routed data lines with ``Time`` (cut to the precision), ``time_text`` and eight channels.

    ``channels`` is an array of (channel, value) for positions 2 to 9 with
    normalized header names; empty cells are null and other non-numeric cells
    ('OPEN', '+OVER') make the line invalid.
    """
    routed = lines.withColumn("daq_table", daq_table_of(F.col("path"))).filter(
        F.col("daq_table").isNotNull())
    headers = header_of(routed, HEADER_LINE, split_commas).select(
        "path", F.transform("raw_header", normalize_header).alias("names"))
    data = (data_lines(routed, HEADER_LINE).withColumn("fields", split_commas(F.col("text")))
            .withColumn("daq_table", daq_table_of(F.col("path"))))
    rec = data.join(headers, "path")
    time_text = F.get(F.col("fields"), F.lit(FIRST_KEPT))
    # Trimming and parsing have their own projections, so that each is done once per line.
    rec = rec.withColumn("_trimmed", trimmed_time(time_text)).withColumn("_parsed", parse_trimmed(F.col("_trimmed")))
    parsed = F.col("_parsed")
    structs, checks = [], [(parsed.isNull(), "Time:type")]
    for pos in range(FIRST_KEPT + 1, LAST_KEPT + 1):
        name = F.get(F.col("names"), F.lit(pos))
        t = F.get(F.col("fields"), F.lit(pos))
        bad = t.isNotNull() & (t != "") & ~is_number(t)
        structs.append(F.struct(name.alias("channel"),
                                F.when(is_number(t), t.try_cast("double")).alias("value")))
        checks.append((bad, F.concat(F.coalesce(name, F.lit(f"field{pos}")), F.lit(":type"))))
    joined = F.concat_ws("|", *[F.when(F.coalesce(c, F.lit(False)), label) for c, label in checks])
    reasons = F.sort_array(F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, r"\|")))
    cells = F.array_join(F.slice("fields", FIRST_KEPT + 2, LAST_KEPT - FIRST_KEPT), "\t", "")
    allowed = f"(?:{NUMBER_CORE}|)"
    valid = parsed.isNotNull() & F.coalesce(cells.rlike(f"^{allowed}(?:\t{allowed})*$"), F.lit(False))
    return rec.select(*LINE_KEYS, "daq_table", time_text.alias("time_text"),
                      time_key(parsed, precision).alias("Time"), F.array(*structs).alias("channels"),
                      reasons.alias("reasons"), valid.alias("valid"))


def daq_rows(lines: DataFrame, precision: str = "second") -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): first valid scan per (daq_table, device_id, Time) in file order."""
    return rows_and_rejects(daq_scans(lines, precision), ["daq_table", "device_id", "Time"],
                            ["daq_table", "device_id", "Time", "channels"], F.col("daq_table"))
def daq_long(rows: DataFrame) -> DataFrame:
    """Stored scans in long form: one row per channel."""
    return (rows.select("daq_table", "device_id", "Time", F.explode("channels").alias("c"))
            .select("daq_table", "device_id", "Time", F.col("c.channel").alias("channel"),
                    F.col("c.value").alias("value")))


def _channel_is(name: str):
    return lambda c: c["channel"] == F.lit(name)


def channel(name: str) -> Column:
    """The value of a scan's channel, by name."""
    return F.get(F.filter("channels", _channel_is(name)), 0)["value"]


def daq_wide(rows: DataFrame, table: str) -> DataFrame:
    """Stored scans of one logger table in its wide layout, channels bound by name."""
    part = rows.filter(F.col("daq_table") == table)
    return part.select("device_id", "Time", *(channel(name).alias(name) for name in DAQ_CHANNELS[table]))

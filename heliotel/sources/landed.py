"""Landed files held as line tables: one row per line with ``(path, line_no)``.

A file's header line is joined back to its data lines by ``path``.  That join
shuffles on the path; a file far larger than the others becomes a skewed
partition, which adaptive execution splits (the header side is one row per
file), so no file is ever gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import decode_line, is_blank
from heliotel.functions.times import instant_to_utc_wall

LINE_KEYS = ["device_id", "path", "modified_at", "line_no"]
# Order in which landed lines are loaded: arrival, then file name, then line.
FILE_ORDER = ["modified_at", "path", "line_no"]


def with_text(lines: DataFrame, decode: bool = True) -> DataFrame:
    """Adds ``text``: the decoded line (or the line unchanged when ``decode`` is false)."""
    text = decode_line(F.col("line")) if decode else F.col("line")
    return lines.withColumn("text", text)


def header_of(lines: DataFrame, header_line: int, splitter) -> DataFrame:
    """One row per file: ``path`` and the header split into ``raw_header``."""
    return (lines.filter(F.col("line_no") == header_line)
            .select("path", splitter(decode_line(F.col("line"))).alias("raw_header")))


def data_lines(lines: DataFrame, after_line: int, decode: bool = True) -> DataFrame:
    """Non-blank lines after the header, with ``text``."""
    return (with_text(lines.filter(F.col("line_no") > after_line), decode)
            .filter(~is_blank(F.col("text")))
            .select(*LINE_KEYS, "text"))


def positions(header: str, names: list[str]) -> Column:
    """Array ``_pos`` of the 0-based position of each name in a header array (-1 when absent).

    Computed once per file; data lines then bind fields by index, one array
    column instead of one column per name.
    """
    # One SQL expression for the whole list: a wide header costs one call, not one per name.
    items = ", ".join(f"CAST(array_position({header}, {sql_string(n)}) AS INT) - 1" for n in names)
    return F.expr(f"array({items})").alias("_pos")


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: list[str]) -> Column:
    """An array of string literals as one expression."""
    return F.expr("array(" + ", ".join(sql_string(v) for v in values) + ")")


def cell_array(count: int, name: str = "_c") -> Column:
    """Array of the fields bound to the first ``count`` names given to :func:`positions`."""
    return F.expr("array(" + ", ".join(f"get(fields, get(_pos, {i}))" for i in range(count)) + ")").alias(name)


def cell(index: int) -> Column:
    """Field bound to the ``index``-th name given to :func:`positions`."""
    return F.get(F.col("fields"), F.get(F.col("_pos"), F.lit(index)))


def first_in_file_order(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keeps, per key, the row that comes first in file order.

    ``row_number() == 1`` lets Spark apply a partial group limit before the shuffle,
    so repeated keys are thinned map-side.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*(order or FILE_ORDER))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def rows_and_rejects(readings: DataFrame, keys: list[str], columns: list[str],
                     feed: str | Column) -> tuple[DataFrame, DataFrame]:
    """Splits parsed readings into the first valid row per key and the rejected lines, with their date of arrival."""
    label = F.lit(feed) if isinstance(feed, str) else feed
    rows = first_in_file_order(readings.filter("valid"), keys).select(*columns)
    rejected = readings.filter(~F.col("valid")).select(
        label.alias("feed"), "path", "line_no", "reasons", F.to_date(instant_to_utc_wall(F.col("modified_at"))).alias("date"))
    return rows, rejected


def landed_lines(files: DataFrame) -> DataFrame:
    """The lines of raw files (device_id, path, modified_at, content) as a line table; other columns are kept.

    Files are split on LF and numbered from 1; a trailing CR stays on its line and the empty
    piece after a final LF is dropped.  Each file must fit in one task, which suits daily
    instrument exports.
    """
    pieces = F.split(F.col("content").cast("string"), "\n", -1)
    pieces = F.when(F.get(pieces, F.size(pieces) - 1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (files.withColumn("_lines", pieces).drop("content").select("*", F.posexplode("_lines").alias("_i", "line"))
            .withColumn("line_no", (F.col("_i") + 1).cast("int")).drop("_i", "_lines"))


def read_landed_files(spark, pattern: str, device_pattern: str = r"/([^/]+)/[^/]+$",
                      binary: bool = False):
    """Landed export files on disk as a line table: device_id, path, modified_at, line_no, line.

    ``device_pattern`` extracts the device folder from the path.
    """
    files = spark.read.format("binaryFile").load(pattern).select(
        F.regexp_extract("path", device_pattern, 1).alias("device_id"), F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modified_at"), "content")
    lines = landed_lines(files)
    return lines.select(*LINE_KEYS, F.col("line").cast("binary").alias("line") if binary else "line")

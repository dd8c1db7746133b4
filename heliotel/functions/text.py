"""Text helpers for landed lines: decoding, blank checks, splitting and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and digits, or a
# leading point, optionally an exponent.  'nan', 'inf' and empty text do not match.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+$"
# Unanchored forms, for checking many cells joined by tabs with one pattern.
NUMBER_CORE = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER_CORE = r"[+-]?\d+"
# Stands for a missing cell when cells are joined; it never matches a value pattern.
MISSING_CELL = "\u0001"
# Separators of tracker log fields: runs of commas, semicolons and colons.
DISH_SEPARATORS = "[,;:]+"


def decode_line(line: Column) -> Column:
    """Bytes or text of one landed line as clean UTF-8 text.

    Invalid bytes, U+FFFD and the byte-order mark are dropped and a trailing CR
    (from CRLF files) is removed.
    """
    text = F.make_valid_utf8(line.cast("string"))
    text = F.regexp_replace(text, r"[\uFFFD\uFEFF]", "")
    return F.regexp_replace(text, "\r$", "")


def strip_ws(text: Column) -> Column:
    """Trim all leading and trailing white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_blank(text: Column) -> Column:
    return strip_ws(text) == F.lit("")


def is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(text: Column) -> Column:
    """Double value of decimal text, null for anything else (``nan`` included)."""
    return F.when(is_number(text), text.try_cast("double"))


def is_int32(text: Column) -> Column:
    """Whole number text within the 32-bit integer range."""
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def split_dish_fields(line: Column) -> Column:
    """Tracker log line split on runs of ',', ';' or ':'; empty fields between separators vanish."""
    return F.split(line, DISH_SEPARATORS, -1)


def csv_fields(line: Column) -> Column:
    """Fields of one CSV record with double-quote quoting, quotes removed.

    Splits on commas outside quotes, so a quoted time such as
    ``"Sunday, May 5, 2024 8:10 PM MST"`` stays one field.  Lines quoted in their first field
    only, as stations write them, are split in one pass.
    """
    first_quoted = r'^"([^"]*)",([^"]*)$'
    plain = F.concat(F.array(F.regexp_extract(line, first_quoted, 1)), F.split(F.regexp_extract(line, first_quoted, 2), ",", -1))
    raw = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.when(line.rlike(first_quoted), plain).otherwise(F.transform(
        raw, lambda f: F.regexp_replace(F.regexp_replace(f, r'^"(.*)"$', "$1"), '""', '"')
    ))


def normalize_header(name: Column) -> Column:
    """Stored column name of a raw export header name.

    In order: trim; runs of '-', white space or '/' become '_'; strip outer '_';
    delete every character outside [A-Za-z0-9_]; strip trailing '_'. Case is kept,
    so 'TC37 (°C)' gives 'TC37_C' and 'Phase Angle (°)' gives 'Phase_Angle'.
    """
    s = strip_ws(name)
    s = F.regexp_replace(s, r"[-\s/]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_]", "")
    return F.regexp_replace(s, r"_+$", "")


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def field_at(fields: Column, position: Column | int) -> Column:
    """0-based element of an array, null when the position is missing or out of range."""
    pos = F.lit(position) if isinstance(position, int) else position
    return F.get(fields, pos)


def sorted_reasons(*checks: tuple[Column, str]) -> Column:
    """Sorted array of the labels whose condition is true (nulls count as false).

    Built from ``concat_ws``, ``split`` and ``sort_array`` rather than a lambda,
    so the checks stay inside whole-stage code generation.
    """
    joined = F.concat_ws("|", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for cond, label in checks])
    return F.sort_array(F.when(joined == F.lit(""), F.array().cast("array<string>"))
                        .otherwise(F.split(joined, r"\|")))


def all_cells_match(cells: list[Column], core: str) -> Column:
    """True when every cell matches ``core`` entirely (a missing cell never does).

    One regular expression over the tab-joined cells replaces one check per
    column, keeping the generated code of wide rows small.
    """
    joined = F.array_join(F.array(*cells), "\t", MISSING_CELL)
    return F.coalesce(joined.rlike(f"^(?:{core})(?:\t(?:{core}))*$"), F.lit(False))


def none_missing(arr: Column) -> Column:
    """True when an array holds no null element."""
    return ~F.array_join(arr.cast("array<string>"), "\t", MISSING_CELL).contains(MISSING_CELL)

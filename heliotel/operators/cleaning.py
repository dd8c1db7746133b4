"""Generic cleaning operators over DataFrames of text fields.

These are the table-level forms of the per-feed rules: column names normalized
or renamed, sentinel cells nulled, incomplete columns dropped, non-numeric rows
removed and rows conformed to a typed schema with reasons.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, strip_ws


def normalized_name(raw: str) -> str:
    """Stored column name of a raw header name (the rule of ``normalize_header``, on the driver)."""
    s = re.sub(r"[-\s/]+", "_", raw.strip())
    s = s.strip("_")
    s = re.sub(r"[^A-Za-z0-9_]", "", s)
    return s.rstrip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Renames every column to its normalized name; two columns mapping to one name is an error."""
    names = [normalized_name(c) for c in df.columns]
    seen = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalize to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Explicit renames; names absent from the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def null_sentinels(df: DataFrame, values=("---",), columns: list[str] | None = None) -> DataFrame:
    """Cells exactly equal to one of ``values`` become null, in every string column (or ``columns``)."""
    targets = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(*values), F.col(c)) for c in targets})


def incomplete_columns(df: DataFrame) -> list[str]:
    """Columns holding at least one null: one aggregate pass, a single row to the driver."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts[c]]


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drops each column that holds any null."""
    return df.drop(*incomplete_columns(df))


def is_decimal(col: Column) -> Column:
    """Trimmed text is a decimal number ('nan', 'inf' and empty text are not)."""
    return F.coalesce(strip_ws(col).rlike(NUMBER_PATTERN), F.lit(False))


def keep_numeric_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keeps rows whose listed fields are all decimal numbers."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_decimal(F.col(c))
    return df.filter(cond)


def conform(df: DataFrame, schema: list[tuple[str, str, bool]], max_length: dict[str, int] | None = None,
            keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Applies a table's types, NOT NULL and length rules to text columns.

    ``schema`` lists (column, type, nullable) with types 'double', 'int',
    'bigint' or 'string'.  Absent nullable columns become null; absent or empty
    required ones are 'column:missing'; text of the wrong type is 'column:type';
    strings over ``max_length`` are 'column:length'.  Returns (valid, rejected),
    the rejected rows carrying the sorted ``reasons``.
    """
    max_length = max_length or {}
    keep = keep or []
    checks, values = [], []
    for name, kind, nullable in schema:
        c = F.col(name) if name in df.columns else F.lit(None).cast("string")
        present = c.isNotNull() & (c != "")
        if not nullable:
            checks.append(F.when(~present, F.lit(f"{name}:missing")))
        if kind == "double":
            checks.append(F.when(present & ~c.rlike(NUMBER_PATTERN), F.lit(f"{name}:type")))
            values.append(F.when(present, c.try_cast("double")).alias(name))
        elif kind in ("int", "bigint"):
            ok = c.rlike(INTEGER_PATTERN) & c.try_cast(kind).isNotNull()
            checks.append(F.when(present & ~ok, F.lit(f"{name}:type")))
            values.append(F.when(present, c.try_cast(kind)).alias(name))
        else:
            if name in max_length:
                checks.append(F.when(present & (F.length(c) > max_length[name]), F.lit(f"{name}:length")))
            values.append(F.when(present, c).alias(name))
    joined = F.concat_ws("|", *checks)
    reasons = F.sort_array(F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, r"\|")))
    out = df.select(*keep, *values, reasons.alias("reasons"))
    return (out.filter(F.size("reasons") == 0).drop("reasons"), out.filter(F.size("reasons") > 0))

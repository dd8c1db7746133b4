"""Incremental loading: new rows by key, merged tables, latest rows and batch date bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.times import ntz_literal, time_key


def date_bounds(batch: DataFrame, time: str = "Time", by: list[str] | None = None) -> DataFrame:
    """Earliest and latest calendar date (and reading count) of a batch, per ``by`` if given."""
    aggs = [F.min(F.to_date(time)).alias("first_date"), F.max(F.to_date(time)).alias("last_date"),
            F.count(F.lit(1)).alias("readings")]
    return batch.groupBy(*(by or [])).agg(*aggs)


def stored_keys(stored: DataFrame, first_date: dt.date | None = None, last_date: dt.date | None = None,
                keys=("device_id",), precision: str = "second", dates: list[dt.date] | None = None) -> DataFrame:
    """Distinct ``(keys, Time cut to the precision)`` of a stored table within a date range.

    The range is applied to the raw ``Time`` so it reaches the Parquet scan as a pushed
    filter, and to the partition column ``date`` where the table has it, so that
    other dates aren't even listed.  With ``dates`` only those of the range are read.
    """
    df = stored
    if "date" in stored.columns and dates is not None:
        df = df.filter(F.col("date").isin(dates))
    elif "date" in stored.columns:
        if first_date is not None:
            df = df.filter(F.col("date") >= F.lit(first_date))
        if last_date is not None:
            df = df.filter(F.col("date") <= F.lit(last_date))
    df = df.select(*keys, "Time")
    if first_date is not None:
        df = df.filter(F.col("Time") >= ntz_literal(dt.datetime.combine(first_date, dt.time())))
    if last_date is not None:
        end = dt.datetime.combine(last_date + dt.timedelta(days=1), dt.time())
        df = df.filter(F.col("Time") < ntz_literal(end))
    return df.select(*keys, time_key(F.col("Time"), precision).alias("Time")).distinct()


def batch_range(batch: DataFrame, time: str = "Time") -> tuple[dt.date | None, dt.date | None]:
    """One-row aggregate brought to the driver: the date range a batch touches."""
    row = batch.agg(F.min(F.to_date(time)).alias("lo"), F.max(F.to_date(time)).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def batch_dates(batch: DataFrame, time: str = "Time") -> list[dt.date]:
    """The dates that a batch touches, in order; few, however many rows it has."""
    return sorted(r[0] for r in batch.select(F.to_date(time)).distinct().collect() if r[0])


def new_rows(batch: DataFrame, stored: DataFrame | list[DataFrame | None] | None, keys=("device_id", "Time"),
             prune: bool = True, dates: list[dt.date] | None = None, precision: str = "second") -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``stored`` (times compared at the given precision).

    Stored rows always win and are never compared by value; old unseen keys are
    accepted; a missing store makes every row new.  With ``prune`` the stored side
    is limited to the batch's dates before the anti-join: a table partitioned by date to exactly
    those, others to their range, so one reading with a wrong year doesn't open all history.  Several stored
    tables may be given, each with its own partitioning.
    """
    tables = [t for t in (stored if isinstance(stored, list) else [stored]) if t is not None]
    if not tables:
        return batch
    if prune:
        dates = batch_dates(batch) if dates is None else dates
        if not dates:
            return batch
    lo, hi = (dates[0], dates[-1]) if prune else (None, None)
    others = [k for k in keys if k != "Time"]
    for table in tables:
        batch = batch.join(stored_keys(table, lo, hi, keys=others, precision=precision, dates=dates if prune else None), list(keys), "left_anti")
    return batch


def merge_new(stored: DataFrame, batch: DataFrame, keys=("device_id", "Time")) -> DataFrame:
    """Table contents after a load: stored rows unchanged plus unseen batch rows."""
    return stored.unionByName(new_rows(batch, stored, keys), allowMissingColumns=True)


def latest_row(df: DataFrame, by: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per ``by``, the row with the greatest ``order`` (struct comparison, nulls lowest)."""
    best = df.groupBy(*by).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_r"))
    return best.select(*by, *[F.col(f"_r.{c}").alias(c) for c in columns])

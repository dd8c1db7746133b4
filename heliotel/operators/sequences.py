"""Order-dependent computations per device, split into day chunks.

A window partitioned only by device would put a busy device (a third of all
rows) into one task.  Here every window is partitioned by ``(keys, chunk)``,
where the chunk is a calendar day of the ordering time, so a group holds at
most one device-day.  What crosses a day boundary (the previous value, the
latest non-null value, a running total) is carried through a summary with one
row per ``(keys, chunk)``, computed by a small window per device and joined
back on the same keys the big side is already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunk_window(keys, chunk, order):
    return Window.partitionBy(*keys, chunk).orderBy(*order)


def neighbour_value(df: DataFrame, keys: list[str], chunk: str, order: list[str],
                    value: str, out: str, direction: str = "previous") -> DataFrame:
    """Adds ``out``: ``value`` of the previous (or next) row per ``keys`` in ``order``."""
    w = _chunk_window(keys, chunk, order)
    if direction == "previous":
        edge = F.lag(F.lit(1)).over(w).isNull()
        inner = F.lag(value).over(w)
        summary = F.max_by(F.col(value), F.struct(*order))
        cross = F.lag("_edge_value").over(Window.partitionBy(*keys).orderBy(chunk))
    elif direction == "next":
        edge = F.lead(F.lit(1)).over(w).isNull()
        inner = F.lead(value).over(w)
        summary = F.min_by(F.col(value), F.struct(*order))
        cross = F.lead("_edge_value").over(Window.partitionBy(*keys).orderBy(chunk))
    else:
        raise ValueError("direction must be 'previous' or 'next'")
    df = df.withColumn("_edge", edge).withColumn(out, inner)
    carry = (df.groupBy(*keys, chunk).agg(summary.alias("_edge_value"))
             .withColumn("_carry", cross).drop("_edge_value"))
    return (df.join(carry, [*keys, chunk], "left")
            .withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_edge", "_carry"))


def running_last(df: DataFrame, keys: list[str], chunk: str, order: list[str],
                 values: dict[str, str]) -> DataFrame:
    """Adds, for each ``out: value`` pair, the latest non-null ``value`` at or before each row."""
    w = _chunk_window(keys, chunk, order).rowsBetween(Window.unboundedPreceding, 0)
    for out, value in values.items():
        df = df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    summary = df.groupBy(*keys, chunk).agg(*[
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias(f"_s_{out}")
        for out, value in values.items()])
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, chunk, *[
        F.last(f"_s_{out}", ignorenulls=True).over(before).alias(f"_c_{out}") for out in values])
    df = df.join(carry, [*keys, chunk], "left")
    for out in values:
        df = df.withColumn(out, F.coalesce(F.col(out), F.col(f"_c_{out}"))).drop(f"_c_{out}")
    return df


def running_sum(df: DataFrame, keys: list[str], chunk: str, order: list[str],
                value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows up to and including each row."""
    w = _chunk_window(keys, chunk, order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn(out, F.sum(F.coalesce(F.col(value), F.lit(0))).over(w))
    totals = df.groupBy(*keys, chunk).agg(F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_t"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, chunk, F.sum("_t").over(before).alias("_carry"))
    return (df.join(carry, [*keys, chunk], "left")
            .withColumn(out, F.col(out) + F.coalesce(F.col("_carry"), F.lit(0))).drop("_carry"))


def day_chunk(time: Column | str) -> Column:
    return F.to_date(F.col(time) if isinstance(time, str) else time)

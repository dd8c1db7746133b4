"""Generic cleaning operators on small hand-built frames."""

import pytest

from heliotel.operators.cleaning import (conform, drop_incomplete_columns, keep_numeric_rows,
                                         normalize_columns, null_sentinels, rename_columns)
from heliotel.sources.weather import SPECIAL_HEADERS


def test_normalize_and_rename(spark):
    df = spark.createDataFrame([(1, 2)], "`TC37 (°C)` INT, `Date/Time` INT")
    assert normalize_columns(df).columns == ["TC37_C", "Date_Time"]
    clash = spark.createDataFrame([(1, 2)], "`A (x)` INT, `A x` INT")
    with pytest.raises(ValueError):
        normalize_columns(clash)
    w = spark.createDataFrame([(1, 2)], "`CO₂` INT, `10 min AVG` INT")
    assert rename_columns(w, SPECIAL_HEADERS).columns == ["CO", "_10_min_AVG"]


def test_sentinels_incomplete_and_numeric(spark):
    # Cells made up for the test, some deliberately malformed.
    df = spark.createDataFrame([("---", " ---", "1", "40.1"), ("----", "x", None, "nan"), ("1e3", "2", "3", " 7 ")],
                               "a STRING, b STRING, c STRING, d STRING")
    got = [tuple(r) for r in null_sentinels(df).collect()]
    assert got[0] == (None, " ---", "1", "40.1")
    assert drop_incomplete_columns(null_sentinels(df)).columns == ["b", "d"]
    assert [tuple(r) for r in keep_numeric_rows(df, ["a", "d"]).collect()] == [("1e3", "2", "3", " 7 ")]


def test_conform_types_nulls_and_lengths(spark):
    df = spark.createDataFrame([("1.5", "2", "ok"), ("x", "1.0", "toolong"), ("", "3", None)],
                               "v STRING, n STRING, s STRING")
    schema = [("v", "double", False), ("n", "int", False), ("s", "string", True), ("battery_level", "int", True)]
    valid, rejected = conform(df, schema, max_length={"s": 3})
    assert [tuple(r) for r in valid.collect()] == [(1.5, 2, "ok", None)]
    reasons = sorted(tuple(r["reasons"]) for r in rejected.collect())
    assert reasons == [("n:type", "s:length", "v:type"), ("v:missing",)]

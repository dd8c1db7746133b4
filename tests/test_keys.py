"""UTC keys and key precision, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from heliotel.functions.times import zoned_to_utc_wall
from heliotel.plans.feeds import load_irradiance_exports
from heliotel.plans.keys import append_by_utc, merged_by_precision
from heliotel.sources.store import read_stored

T = dt.datetime


def test_zone_names_part_the_repeated_hour(spark):
    wall = T(2024, 11, 3, 1, 30)
    rows = [(wall, '"Sunday, November 3, 2024 1:30 AM MDT"'), (wall, "Sunday, November 3, 2024 1:30 AM MST"),
            (wall, "2024-11-03 01:30:00"), (wall, "Sunday, November 3, 2024 1:30 AM"), (T(2024, 3, 10, 2, 30), "2024-03-10 02:30:00")]
    df = spark.createDataFrame(rows, "wall TIMESTAMP_NTZ, text STRING")
    got = [r[0] for r in df.select(zoned_to_utc_wall(F.col("wall"), F.col("text"), F.lit("America/Denver"))).collect()]
    assert got == [T(2024, 11, 3, 7, 30), T(2024, 11, 3, 8, 30), T(2024, 11, 3, 7, 30), T(2024, 11, 3, 7, 30), T(2024, 3, 10, 9, 30)]


def test_appending_by_utc_twice_stores_each_reading_once(spark, scratch):
    wall = T(2024, 11, 3, 1, 30)
    rows = spark.createDataFrame([("a", T(2024, 11, 3, 7, 30), wall, 1), ("a", T(2024, 11, 3, 8, 30), wall, 2)],
                                 "device_id STRING, _utc TIMESTAMP_NTZ, Time TIMESTAMP_NTZ, x INT")
    append_by_utc(rows.where("x = 1"), scratch, "made")
    append_by_utc(rows, scratch, "made")
    append_by_utc(rows.limit(0), scratch, "made")
    got = read_stored(spark, scratch, "made").select("x", F.unix_seconds("utc"), "Time").orderBy("x").collect()
    first = int(T(2024, 11, 3, 7, 30, tzinfo=dt.timezone.utc).timestamp())
    assert list(map(tuple, got)) == [(1, first, wall), (2, first + 3600, wall)]


def test_coarser_keys_merge_more_readings(spark):
    at = lambda s, f=0: T(2024, 1, 1, 0, 0, s, f)
    rows = [("t", "a", at(1), 5), ("t", "a", at(1), 5), ("t", "a", at(1, 500), 5), ("t", "a", at(2), 6), ("t", "b", at(1), 6)]
    df = spark.createDataFrame(rows, "target STRING, device_id STRING, Time TIMESTAMP_NTZ, values BIGINT")
    got = {r["precision"]: (r["lines"], r["keys"], r["differing"]) for r in merged_by_precision(df).collect()}
    assert got == {"microsecond": (5, 4, 0), "second": (5, 3, 0), "minute": (5, 2, 1)}


def test_a_load_keeps_one_reading_per_minute_if_asked(spark):
    lines = ["Date,Time,Data,Unit", "2024-01-01,10:00:05,1,x", "2024-01-01,10:00:50,2,x", "2024-01-01,10:01:00,3,x"]
    df = spark.createDataFrame([("a", "f", T(2024, 1, 2), i, t.encode()) for i, t in enumerate(lines, 1)],
                               "device_id STRING, path STRING, modified_at TIMESTAMP, line_no INT, line BINARY")
    stored = spark.createDataFrame([("a", T(2024, 1, 1, 10, 1, 30), 9.0)], "device_id STRING, Time TIMESTAMP_NTZ, Data DOUBLE")
    kept = lambda **options: sorted(r["Data"] for r in load_irradiance_exports(df, stored, **options)[0].collect())
    assert kept() == [1, 2, 3] and kept(precision="minute") == [1]

"""Column expressions on hand-built values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from heliotel.functions.text import decode_line, normalize_header, split_dish_fields
from heliotel.functions.times import (combine_date_time, epoch_to_local, format_iso, parse_day_first,
                                      parse_log_time, parse_mixed, time_key)
from heliotel.sources.weather import stored_weather_name


def one(spark, expr, value, schema="x STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_normalize_header(spark):
    cases = {"TC37 (°C)": "TC37_C", "Phase Angle (°)": "Phase_Angle", "Phase Angle ()": "Phase_Angle",
             "x-Axis Vibration Magnitude (g)": "x_Axis_Vibration_Magnitude_g",
             "Coolant Flow Rate (L/min)": "Coolant_Flow_Rate_L_min", "  Date/Time ": "Date_Time"}
    for raw, want in cases.items():
        assert one(spark, normalize_header, raw) == want


def test_weather_names(spark):
    cases = {"10 min AVG": "_10_min_AVG", "PM2.5 CH1": "PM2_5_CH1", "CO₂": "CO",
             "CO₂ Sensor Battery": "CO_Sensor_Battery", "HCHO+VOC Sensor battery": "HCHO_VOC_Sensor_battery",
             "Barometric pressure (Absolute)": "Barometric_pressure_Absolute", "Time": "Time"}
    for raw, want in cases.items():
        assert one(spark, stored_weather_name, raw) == want


def test_decode_drops_bad_bytes_bom_and_cr(spark):
    assert one(spark, decode_line, b"Phase (\xb0)\r", "x BINARY") == "Phase ()"
    assert one(spark, decode_line, "\ufeffTime,Data") == "Time,Data"


def test_day_first_and_month_first(spark):
    assert one(spark, parse_day_first, "03/04/2024 1:02:03") == dt.datetime(2024, 4, 3, 1, 2, 3)
    assert one(spark, parse_day_first, "7/3/2024 09:56:51.5") == dt.datetime(2024, 3, 7, 9, 56, 51, 500000)
    assert one(spark, parse_day_first, "31/02/2024 01:02:03") is None
    assert one(spark, parse_day_first, " 03/04/2024 1:02:03") is None
    assert one(spark, parse_mixed, "3/4/2024 1:02:03 AM") == dt.datetime(2024, 3, 4, 1, 2, 3)
    assert one(spark, parse_mixed, "3/4/2024 12:02:03 AM") == dt.datetime(2024, 3, 4, 0, 2, 3)
    assert one(spark, parse_mixed, '"Sunday, May 5, 2024 8:10 PM MST"') == dt.datetime(2024, 5, 5, 20, 10)
    assert one(spark, parse_mixed, "Sunday, November 3, 2024 1:30 AM EDT") == \
        one(spark, parse_mixed, "Sunday, November 3, 2024 1:30 AM EST")
    assert one(spark, parse_mixed, "2024-07-22 11:59:47.250") == dt.datetime(2024, 7, 22, 11, 59, 47, 250000)
    assert one(spark, parse_mixed, "garbage") is None


def test_log_time_and_combine(spark):
    assert one(spark, parse_log_time, " 2024-06-10-11-57-21 ") == dt.datetime(2024, 6, 10, 11, 57, 21)
    assert one(spark, parse_log_time, "") is None
    df = spark.createDataFrame([("02/05/2024", "07:00:00"), ("2024-02-05", "07:02:00"), (None, "07:00:00"),
                                ("2/5/2024", "07:00:00")], "d STRING, t STRING")
    got = [r[0] for r in df.select(combine_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 2, 5, 7), dt.datetime(2024, 2, 5, 7, 2), None, None]


def test_time_key_and_format(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5, 999999),)], "t TIMESTAMP_NTZ")
    r = df.select(time_key(F.col("t")).alias("k"), format_iso(F.col("t")).alias("i")).first()
    assert r["k"] == dt.datetime(2024, 3, 10, 2, 30, 5) and r["i"] == "2024-03-10T02:30:05"


def test_epoch_to_local_handles_daylight_saving(spark):
    df = spark.createDataFrame([(1704067200, "America/New_York"), (1720000000, "America/New_York")],
                               "s BIGINT, z STRING")
    got = [r[0] for r in df.select(epoch_to_local(F.col("s"), F.col("z"))).collect()]
    assert got == [dt.datetime(2023, 12, 31, 19, 0), dt.datetime(2024, 7, 3, 5, 46, 40)]


def test_split_keeps_outer_empty_pieces(spark):
    assert one(spark, split_dish_fields, ",a;;:b,") == ["", "a", "b", ""]

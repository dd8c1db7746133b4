"""Sun position against the worked example of Reda and Andreas (2004)."""

import datetime as dt

from pyspark.sql import functions as F

from heliotel.functions.solar import sun_position


def test_published_example(spark):
    # 17 October 2003, 12:30:30 local time at UTC-7 (19:30:30 UTC), 39.742476 N, 105.1786 W:
    # topocentric zenith 50.11162 degrees, azimuth 194.34024 degrees.
    df = spark.createDataFrame([(dt.datetime(2003, 10, 17, 19, 30, 30), 39.742476, -105.1786)],
                               "t TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE")
    r = df.select(sun_position(F.col("t"), F.col("lat"), F.col("lon")).alias("s")).first()["s"]
    assert abs(r["elevation"] - (90 - 50.11162)) < 0.02
    assert abs(r["azimuth"] - 194.34024) < 0.02


def test_night_and_range(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 21, 8, 0), 25.77, -80.18)],
                               "t TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE")
    r = df.select(sun_position(F.col("t"), F.col("lat"), F.col("lon")).alias("s")).first()["s"]
    assert r["elevation"] < -1 and 0 <= r["azimuth"] < 360

"""Reports over several feeds, compared with plain-Python versions on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from heliotel.plans.history import hourly_by_site, revisions, session_report

T = dt.datetime


def test_sessions_take_the_records_between_their_commands(spark):
    start = T(2024, 1, 1, 22)
    minute = lambda m: start + dt.timedelta(minutes=m)
    said = [(0, "1,s"), (10, "1,t"), (20, "1,t"), (30, "4,q"), (200, "1,w"), (200, "1,t"), (210, "1,s"), (300, "1,t")]
    commands = spark.createDataFrame([("t", minute(m), i, c) for i, (m, c) in enumerate(said)],
                                     "device_id STRING, Time TIMESTAMP_NTZ, line_no BIGINT, command STRING")
    times = [5, 10, 15, 100, 150, 199, 200, 209, 210, 250]
    messages = spark.createDataFrame(
        [("t", minute(m), i, f"gyro: 10,20,0,{10.5 if i % 2 else 10},20") for i, m in enumerate(times)],
        "device_id STRING, Time TIMESTAMP_NTZ, line_no BIGINT, message STRING")
    devices = spark.createDataFrame([("t", 1, "wifi")], "device_id STRING, site_id BIGINT, link STRING")
    got = {r["line_no"]: r for r in session_report(commands, messages, devices).collect()}
    # Tracking starts at commands 1, 5 and 7; the only heartbeat is followed by silence within the first session.
    assert {k: (r["end_time"], r["records"], r["outages"]) for k, r in got.items()} == {
        1: (minute(200), 5, 1), 5: (minute(210), 2, 0), 7: (None, 0, 0)}
    assert got[1]["end_mode"] not in (None, "track") and got[7]["end_mode"] is None
    assert abs(got[1]["mean_abs_elevation"] - 0.3) < 1e-9 and abs(got[1]["within_deadband"] - 0.4) < 1e-9
    assert got[7]["within_deadband"] is None


def test_hourly_history_keeps_feeds_apart_and_counts_in_utc(spark):
    devices = spark.createDataFrame([("a", 1, "wifi"), ("b", 1, "wifi")], "device_id STRING, site_id BIGINT, link STRING")
    sites = spark.createDataFrame([(1, 40.0, -105.0, "America/Denver")],
                                  "site_id BIGINT, latitude DOUBLE, longitude DOUBLE, time_zone STRING")
    rows = [("a", T(2024, 1, 1, 17, 5), 30.0, None), ("a", T(2024, 1, 1, 17, 59), 40.0, None), ("b", T(2024, 1, 1, 17, 30), None, 7),
            ("b", T(2024, 1, 1, 17, 40), None, 5), ("b", T(2024, 1, 1, 18), None, None), ("unknown", T(2024, 1, 1, 17), 99.0, None)]
    readings = spark.createDataFrame(rows, "device_id STRING, Time TIMESTAMP_NTZ, outdoor_f DOUBLE, meter_wh BIGINT")
    for name in ("irradiance_w_m2", "engine_power_w", "within_deadband"):
        readings = readings.withColumn(name, F.lit(None).cast("double"))
    got = hourly_by_site(readings, devices, sites).select(F.unix_seconds("hour"), "outdoor_f", "meter_wh").collect()
    midnight = int(T(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, got)) == [(midnight, 35.0, 12), (midnight + 3600, None, None)]


def test_revisions_compare_first_and_last_delivery(spark):
    deliveries = {  # key: values (x, y) in order of delivery
        1: [(1.0, "a"), (1.0, "a")], 2: [(1.0, "a"), (2.0, "a")], 3: [(0.0, None), (-0.0, None)], 4: [(None, "a"), (1.0, "b")],
        5: [(1.0, "a"), (9.0, "z"), (1.0, "a")], 6: [(1.0, "a")]}
    rows = [("d", f"f{i}", T(2024, 1, 1 + i), k, T(2024, 1, 1, 0, 0, k), *v, True) for k, vs in deliveries.items() for i, v in enumerate(vs)]
    rows.append(("d", "f9", T(2024, 1, 20), 1, T(2024, 1, 1, 0, 0, 1), 5.0, "q", False))
    readings = spark.createDataFrame(rows, "device_id STRING, path STRING, modified_at TIMESTAMP, line_no INT, "
                                           "Time TIMESTAMP_NTZ, x DOUBLE, y STRING, valid BOOLEAN")
    got = revisions(readings, "made", [("y", F.col("y")), ("x", F.col("x"))]).collect()
    assert {(r["Time"].second, tuple(r["changed"]), r["deliveries"], r["first_path"], r["last_path"]) for r in got} == {
        (2, ("x",), 2, "f0", "f1"), (4, ("x", "y"), 2, "f0", "f1")}

"""Operators on small hand-built tables, checked against hand-computed results."""

import datetime as dt

from pyspark.sql import functions as F

from heliotel.operators.incremental import merge_new, new_rows
from heliotel.plans.feeds import counter_deltas
from heliotel.plans.tracker import command_states, outages, positions

T = dt.datetime


def test_new_rows_anti_join(spark):
    stored = spark.createDataFrame([("a", T(2024, 1, 1, 0, 0, 0, 400000), 1.0), ("a", T(2024, 1, 2), 2.0)],
                                   "device_id STRING, Time TIMESTAMP_NTZ, Data DOUBLE")
    batch = spark.createDataFrame([("a", T(2024, 1, 1), 9.0),      # changed value for a stored second
                                   ("a", T(2023, 12, 1), 3.0),     # old unseen key
                                   ("b", T(2024, 1, 1), 4.0)],     # other device, same second
                                  "device_id STRING, Time TIMESTAMP_NTZ, Data DOUBLE")
    got = sorted(tuple(r) for r in new_rows(batch, stored, prune=False).collect())
    assert got == [("a", T(2023, 12, 1), 3.0), ("b", T(2024, 1, 1), 4.0)]
    pruned = sorted(tuple(r) for r in new_rows(batch, stored).collect())
    assert pruned == got
    assert new_rows(batch, None).count() == 3
    merged = merge_new(stored, batch)
    assert merged.count() == 4
    assert merge_new(merged, batch).count() == 4  # loading twice equals loading once


def _lines(spark, rows):
    return spark.createDataFrame(
        [("dlg", p, T(2024, 1, 1), n, line) for p, n, line in rows],
        "device_id STRING, path STRING, modified_at TIMESTAMP, line_no INT, line STRING")


def test_meter_deltas_and_law(spark):
    r = spark.createDataFrame([("m", T(2024, 1, 1, 10), 100), ("m", T(2024, 1, 1, 11), 130),
                               ("m", T(2024, 1, 2, 9), 130), ("m", T(2024, 1, 3, 9), 5)],
                              "device_id STRING, Time TIMESTAMP_NTZ, power_produced BIGINT")
    got = [x["delta"] for x in counter_deltas(r).orderBy("Time").collect()]
    assert got == [None, 30, 0, -125]
    assert sum(d for d in got if d is not None) == 5 - 100


def test_encoder_calibration_then_pulses(spark):
    c = spark.createDataFrame([
        ("t", "azimuth", T(2024, 1, 1, 10), 1, 1000, 1, 350.0),
        ("t", "azimuth", T(2024, 1, 1, 23, 59, 59), 2, 9000, 1, None),
        ("t", "azimuth", T(2024, 1, 2, 0, 0, 9), 3, 16844, 1, None),     # crosses a day: 15,844 pulses in all
        ("t", "azimuth", T(2024, 1, 2, 0, 0, 19), 4, 100, -1, None),      # counter restart, negative direction
        ("t", "azimuth", T(2024, 1, 2, 0, 0, 29), 5, 200, None, 400.0),   # invalid calibration ignored
        ("t", "elevation", T(2024, 1, 1, 10), 6, 50, 1, None),            # no calibration yet
    ], "device_id STRING, axis STRING, Time TIMESTAMP_NTZ, line_no BIGINT, counter BIGINT, direction INT, "
       "calibration DOUBLE")
    got = {r["line_no"]: r["position"] for r in positions(c).collect()}
    assert got[1] == 350.0
    assert abs(got[3] - 9.9995) < 1e-3
    assert abs(got[4] - (got[3] - 100 / 792.22)) < 1e-9
    assert abs(got[5] - got[4]) < 1e-9
    assert got[6] is None


def test_command_state_carries_across_days(spark):
    c = spark.createDataFrame([
        ("t", T(2024, 1, 1, 10), 1, "1,t"), ("t", T(2024, 1, 1, 10, 1), 2, "0,40.5,180.25"),
        ("t", T(2024, 1, 1, 10, 2), 3, "0,abc,1"), ("t", T(2024, 1, 2, 9), 4, "4,q"),
        ("t", T(2024, 1, 2, 9, 1), 5, " 1,s "), ("t", T(2024, 1, 2, 9, 2), 6, "1,x"),
        ("u", T(2024, 1, 1, 10), 1, "4,q")],
        "device_id STRING, Time TIMESTAMP_NTZ, line_no BIGINT, command STRING")
    got = {(r["device_id"], r["line_no"]): (r["mode"], r["target_elevation"]) for r in command_states(c).collect()}
    assert got == {("t", 1): ("track", None), ("t", 2): ("track", 40.5), ("t", 4): ("track", 40.5),
                   ("t", 5): ("stow", 40.5), ("u", 1): (None, None)}


def test_one_outage_for_gaps_of_5_and_40_seconds(spark):
    c = spark.createDataFrame([("t", T(2024, 1, 1, 10), 1, "4,q"), ("t", T(2024, 1, 1, 10, 0, 5), 2, "4,q"),
                               ("t", T(2024, 1, 1, 10, 0, 5), 3, "4,q"), ("t", T(2024, 1, 1, 10, 0, 45), 4, "4,q"),
                               ("t", T(2024, 1, 1, 10, 1, 5), 5, "1,t")],
                              "device_id STRING, Time TIMESTAMP_NTZ, line_no BIGINT, command STRING")
    d = spark.createDataFrame([("t", "wifi")], "device_id STRING, link STRING")
    got = outages(c, d).collect()
    assert len(got) == 1 and got[0]["silence_s"] == 40.0
    assert got[0]["outage_start"] == T(2024, 1, 1, 10, 0, 30)


def _messages(spark, rows):
    return spark.createDataFrame(rows, "device_id STRING, Time TIMESTAMP_NTZ, line_no BIGINT, message STRING")


def test_results_do_not_depend_on_partitioning(spark):
    c = spark.createDataFrame(
        [("t", "azimuth", T(2024, 1, 1 + i // 50, 10) + dt.timedelta(seconds=i), i, i * 7, 1,
          350.0 if i % 37 == 0 else None) for i in range(300)],
        "device_id STRING, axis STRING, Time TIMESTAMP_NTZ, line_no BIGINT, counter BIGINT, direction INT, "
        "calibration DOUBLE")
    a = sorted(tuple(r) for r in positions(c.repartition(1)).collect())
    b = sorted(tuple(r) for r in positions(c.repartition(7, "line_no")).collect())
    assert a == b

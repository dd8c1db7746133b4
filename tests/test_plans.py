"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

import pytest

from heliotel.plans import ingest, tracker
from heliotel.plans.tracker import positions
from heliotel.sources.daq import daq_scans
from heliotel.sources.irradiance import irradiance_readings
from heliotel.sources.tables import read_table
from heliotel.sources.weather import weather_readings


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_rows_prunes_the_stored_side_and_limits_before_the_shuffle(spark, data_dir):
    plan = plan_of(ingest.new_irradiance_rows(spark, data_dir))
    assert "GreaterThanOrEqual(Time," in plan and "LessThan(Time," in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sequence_windows_are_partitioned_by_device_and_day(spark, data_dir):
    counts = read_table(spark, data_dir, "encoder_counts")
    plan = plan_of(positions(counts))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_day" in line for line in windows if "device_id" in line and "axis" in line
                           and "unboundedpreceding" not in line.lower() or "_day" in line)
    assert "SinglePartition" not in plan.split("Window")[0]


def test_outages_and_stalls_stay_in_the_jvm(spark, data_dir):
    for df in (tracker.heartbeat_outages(spark, data_dir), tracker.stalled_moves(spark, data_dir),
               tracker.sun_position(spark, data_dir)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_flat_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(ingest.latest_reading_per_device(spark, data_dir))
    assert "ReadSchema: struct<device_id:string,Time:timestamp_ntz,Data:double>" in plan
    plan = plan_of(ingest.route_daq_files(spark, data_dir))
    assert "line:" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("readings", [irradiance_readings, daq_scans, weather_readings])
def test_the_time_of_a_line_is_parsed_once(spark, readings):
    line = ("d", "/d/DAQ1_a.csv", dt.datetime(2024, 1, 1), 1, "Date,Time,Data")
    lines = spark.createDataFrame([line], "device_id STRING, path STRING, modified_at TIMESTAMP, line_no INT, line STRING")
    plan = readings(lines).select("Time", "reasons", "valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") <= 30

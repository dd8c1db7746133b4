"""Loads and streams that run again, or whose devices deliver late."""

import datetime as dt
import os
import re

import pytest

from heliotel.functions.solar import sun_position
from heliotel.operators.incremental import new_rows
from heliotel.plans import ingest, tracker
from heliotel.sources.store import append_table, read_stored
from heliotel.streaming import stored_outages, stream_heartbeat_outages
from pyspark.sql import functions as F

T = dt.datetime


def _contents(spark, store):
    tables = {name: read_stored(spark, store, name) for name in sorted(os.listdir(store))
              if name != "dish_logs" and not name.startswith("_")}
    return {name: 0 if table is None else table.count() for name, table in tables.items()}


def test_loads_of_all_feeds_repeat_without_effect(spark, data_dir, scratch):
    small = os.path.join(os.path.dirname(data_dir), "sf0.001")
    first = {r.target: r for r in ingest.load_all_feeds(spark, small, scratch).collect()}
    before = _contents(spark, scratch)
    second = {r.target: r for r in ingest.load_all_feeds(spark, small, scratch).collect()}
    assert _contents(spark, scratch) == before
    assert all(r.status == "ok" and r.rows_written == 0 and r.rows_rejected == first[t].rows_rejected for t, r in second.items())
    assert sum(r.rows_written for r in first.values()) > 0 and sum(r.rows_rejected for r in first.values()) > 0


def test_daily_replay_and_board_telemetry_repeat_without_effect(spark, data_dir, scratch):
    small = os.path.join(os.path.dirname(data_dir), "sf0.001")
    total = lambda rows: sum(r.rows_appended for r in rows)
    first = ingest.replay_daily_loads(spark, small, scratch).collect()
    second = ingest.replay_daily_loads(spark, small, scratch).collect()
    assert total(first) > 0 and total(second) == 0
    assert {r.store_rows for r in second} == {max(r.store_rows for r in first)}
    rows = tracker.board_telemetry_to_dish_status(spark, small, scratch).count()
    logged = spark.read.text(os.path.join(scratch, "dish_logs")).count()
    assert tracker.board_telemetry_to_dish_status(spark, small, scratch).count() == rows > 0
    assert spark.read.text(os.path.join(scratch, "dish_logs")).count() == logged


def test_new_row_check_reads_only_the_dates_of_the_batch(spark, scratch):
    history = spark.createDataFrame([("d", T(2024, 1, d, 12), float(d)) for d in range(1, 29)], "device_id string, Time timestamp_ntz, Data double")
    append_table(history, scratch, "pyro")
    batch = history.where("Data between 10 and 12").withColumn("Time", F.expr("Time + interval 1 hour"))
    found = new_rows(batch, read_stored(spark, scratch, "pyro", dated=True))
    # Spark cuts the filters in a plan's text after 100 characters otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = re.search(r"PartitionFilters: (.*), PushedFilters", plan)[1]
    assert all(f"2024-01-{day}" in filters for day in (10, 11, 12)) and "2024-01-13" not in filters
    assert found.count() == 3


@pytest.fixture()
def late_files(spark, scratch):
    """Writes rows of device "b" a file after those of the others, though they are hours older."""
    def write(df):
        source = os.path.join(scratch, "source")
        for part in (df.where("device_id = 'a'"), df.where("device_id = 'b'")):
            part.coalesce(1).write.mode("append").parquet(source)
        return [source, os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")]
    return write


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_outages_of_late_devices(spark, late_files):
    beats = [(d, T(2024, 1, 1, 20 - 9 * (d == "b")) + dt.timedelta(seconds=5 * i + 300 * (i > 20)), i, "4,q") for d in "ab" for i in range(40)]
    commands = spark.createDataFrame(beats, "device_id string, Time timestamp_ntz, line_no bigint, command string")
    devices = spark.createDataFrame([("a", "wifi"), ("b", "serial")], "device_id string, link string").withColumn("kind", F.lit("tracker"))
    source, sink, checkpoint = late_files(commands)
    _run(stream_heartbeat_outages(spark, source, devices, sink, checkpoint, max_files=1))
    want = [tuple(r)[:3] for r in tracker.outages(commands, devices).where("next_heartbeat is not null").collect()]
    # The other device's clock has long passed the end of b, which is silent since then.
    last = max(t for d, t, *_ in beats if d == "b")
    assert sorted(map(tuple, stored_outages(spark, sink).collect())) == sorted([*want, ("b", last, last + dt.timedelta(seconds=45))])
    assert len(want) == 2


def test_unordered_heartbeats_in_one_large_file_equal_the_batch_query(spark, scratch):
    beats = [("a", T(2024, 1, 1) + dt.timedelta(seconds=7 * i + 60 * (i // 3000)), i, " 4,q") for i in range(30_000)]
    commands = spark.createDataFrame(beats, "device_id string, Time timestamp_ntz, line_no bigint, command string")
    devices = spark.createDataFrame([("a", "wifi")], "device_id string, link string")
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("source", "sink", "checkpoint"))
    commands.orderBy(F.xxhash64("line_no")).coalesce(1).write.parquet(source)
    _run(stream_heartbeat_outages(spark, source, devices, sink, checkpoint))
    want = tracker.outages(commands, devices).select("device_id", "last_heartbeat", "outage_start").collect()
    assert sorted(map(tuple, stored_outages(spark, sink).collect())) == sorted(map(tuple, want)) and len(want) == 9


def test_silent_trackers_are_reported_and_late_heartbeats_withdraw_it(spark, scratch):
    """Made-up heartbeats: b falls silent; then some of its heartbeats turn up late, and later on it comes back."""
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("source", "sink", "checkpoint"))
    devices = spark.createDataFrame([("a", "wifi")], "device_id string, link string")
    at = lambda s: T(2024, 1, 1, 23, 50) + dt.timedelta(seconds=s)

    def after(*beats):
        rows = [(d, at(s), s, "4,q") for d, times in beats for s in times]
        spark.createDataFrame(rows, "device_id string, Time timestamp_ntz, line_no bigint, command string").coalesce(1).write.mode("append").parquet(source)
        _run(stream_heartbeat_outages(spark, source, devices, sink, checkpoint))
        return sorted((r.device_id, (r.last_heartbeat - at(0)).seconds) for r in stored_outages(spark, sink).collect())

    assert after(("a", range(0, 300, 5)), ("b", range(0, 100, 5))) == [("b", 95)]
    assert after(("a", range(300, 1200, 5))) == [("b", 95)]
    assert after(("b", range(100, 200, 5))) == [("b", 195)]
    assert after(("b", range(900, 1195, 5))) == [("b", 195)]
    assert after(("b", range(200, 900, 20))) == []


def test_sun_stays_close_to_the_published_example(spark):
    """Reda and Andreas, 17 October 2003, 12:30:30 at UTC-7: azimuth 194.34024, elevation 39.88838."""
    row = spark.range(1).select(sun_position(F.lit(T(2003, 10, 17, 19, 30, 30)).cast("timestamp_ntz"), F.lit(39.742476), F.lit(-105.1786)).alias("s")).first().s
    assert abs(row.azimuth - 194.34024) < 0.003 and abs(row.elevation - 39.88838) < 0.01

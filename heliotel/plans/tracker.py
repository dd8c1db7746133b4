"""Jobs over sun-tracker data: board telemetry, pointing, sun position, commands,
link outages and encoder angles.

Per-device sequences use the day-chunked windows of
:mod:`heliotel.operators.sequences`, so a tracker holding a large share of all
messages is spread over one task per day instead of one task in total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.functions.solar import sun_position as sun_expr
from heliotel.functions.times import (format_log_stamp, local_to_utc_wall, seconds_between,
                                      time_key, utc_wall_to_instant)
from heliotel.functions.tracker import (DEADBAND, NO_TARGET, STOW_TARGET, commanded_target,
                                        deadband_class, mode_of_letter, pointing_error,
                                        shortest_arc)
from heliotel.operators.incremental import new_rows
from heliotel.operators.sequences import day_chunk, neighbour_value, running_last, running_sum
from heliotel.plans.feeds import site_zones
from heliotel.session import work_folder
from heliotel.sources.board import telemetry_records
from heliotel.sources.commands import decode_commands as decode, heartbeats
from heliotel.sources.store import append_table, read_stored
from heliotel.sources.tables import read_table

# Link timeouts in seconds by link kind; unknown links use the Wi-Fi value.
LINK_TIMEOUT_S = {"wifi": 25, "serial": 45}
DEFAULT_TIMEOUT_S = 25
# Encoder pulses per degree of axis rotation.
PULSES_PER_DEGREE = 792.22
# Shortest time an axis must stay outside the deadband to count as a stalled move.
STALL_SECONDS = 120
RECORD_ORDER = ["Time", "line_no", "record_no"]


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _records(spark, folder) -> DataFrame:
    return telemetry_records(_t(spark, folder, "board_messages"))


# ---------------------------------------------------------------- board telemetry

def extract_board_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Every telemetry record of the polled board messages, with its position in the poll."""
    return _records(spark, folder)


def dish_status_rows(records: DataFrame) -> DataFrame:
    """One dish_status row per (device_id, second): the record with least (line_no, record_no)."""
    keyed = records.withColumn("Time", time_key(F.col("Time")))
    best = keyed.groupBy("device_id", "Time").agg(F.min(F.struct(
        "line_no", "record_no", "elevation", "azimuth", "target_elevation", "target_azimuth")).alias("r"))
    return best.select("device_id", "Time",
                       F.col("r.elevation").alias("current_elevation_angle"),
                       F.col("r.azimuth").alias("current_azimuth_angle"),
                       F.col("r.target_elevation").alias("sun_elevation_angle"),
                       F.col("r.target_azimuth").alias("sun_azimuth_angle"))


def dish_log_lines(records: DataFrame) -> DataFrame:
    """Tracker log lines for each record: one file per device and date, numbered in order."""
    line = F.concat(format_log_stamp(F.col("Time")), F.lit(" :  "), F.format_string(
        "%.2f,%.2f,%.2f,%.2f,%.2f", "elevation", "azimuth", "yaw", "target_elevation", "target_azimuth"))
    df = records.withColumn("log_date", F.to_date("Time"))
    w = Window.partitionBy("device_id", "log_date").orderBy(*RECORD_ORDER)
    return df.select("device_id", "log_date", F.row_number().over(w).cast("bigint").alias("line_no"),
                     line.alias("line"))


def write_dish_logs(lines: DataFrame, folder: str) -> None:
    """Writes log lines as text files partitioned by device and date, in line order.

    Files are added to ``folder``; nothing already there is replaced.
    """
    (lines.repartition("device_id", "log_date")
     .sortWithinPartitions("device_id", "log_date", "line_no")
     .select("device_id", "log_date", "line").write.mode("append")
     .partitionBy("device_id", "log_date").text(folder))


def write_dish_log_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes extracted telemetry as dated tracker log files; returns the lines written."""
    lines = dish_log_lines(_records(spark, folder))
    write_dish_logs(lines, out or work_folder(spark, "dish-logs"))
    return lines


def board_telemetry_to_dish_status(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The dish_status table after appending the seconds of board telemetry that it lacks.

    The same seconds are also logged as dated files; a repeated run adds nothing.
    """
    store = store or work_folder(spark, "store")
    records = _records(spark, folder)
    path = work_folder(spark, "dish-status-batch")
    new_rows(dish_status_rows(records), read_stored(spark, store, "dish_status", dated=True)).write.parquet(path)
    rows = spark.read.parquet(path)
    append_table(rows, store, "dish_status")
    fresh = records.withColumn("_second", time_key(F.col("Time"))).join(
        rows.select("device_id", F.col("Time").alias("_second")), ["device_id", "_second"], "left_semi").select(records.columns)
    write_dish_logs(dish_log_lines(fresh), f"{store}/dish_logs")
    held = read_stored(spark, store, "dish_status")
    return rows if held is None else held


# ---------------------------------------------------------------- pointing

def with_errors(records: DataFrame) -> DataFrame:
    err_el = pointing_error(F.col("target_elevation"), F.col("elevation"))
    err_az = pointing_error(F.col("target_azimuth"), F.col("azimuth"))
    return (records.withColumn("error_elevation", err_el).withColumn("error_azimuth", err_az)
            .withColumn("class_elevation", deadband_class(F.col("error_elevation")))
            .withColumn("class_azimuth", deadband_class(F.col("error_azimuth"))))


def pointing_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Target minus actual per axis for every record, classed by the 0.1 degree deadband."""
    e = with_errors(_records(spark, folder))
    return e.select("device_id", "line_no", "record_no", "error_elevation", "error_azimuth",
                    "class_elevation", "class_azimuth",
                    shortest_arc(F.col("error_azimuth")).alias("arc_azimuth"))


def axis_errors(records: DataFrame) -> DataFrame:
    """A row for each record and axis with the axis' pointing error."""
    e = with_errors(records)
    axes = F.explode(F.array(
        F.struct(F.lit("elevation").alias("axis"), F.col("error_elevation").alias("error")),
        F.struct(F.lit("azimuth").alias("axis"), F.col("error_azimuth").alias("error"))))
    return e.select("device_id", "Time", "line_no", "record_no", axes.alias("a")).select(
        "device_id", "Time", "line_no", "record_no", "a.axis", "a.error")


def pointing_error_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of absolute error per tracker and axis.

    ``percentile_approx`` keeps mergeable sketches, so the aggregate is combined
    map-side and a busy tracker does not gather its errors into one task.
    """
    a = axis_errors(_records(spark, folder)).filter(F.col("error").isNotNull())
    q = F.percentile_approx(F.abs("error"), [0.5, 0.95, 0.99], accuracy)
    return (a.groupBy("device_id", "axis").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("device_id", "axis", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def tracking_accuracy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracker and day: records, records with targets, mean absolute errors, share in deadband."""
    e = with_errors(_records(spark, folder))
    both = F.col("error_elevation").isNotNull() & F.col("error_azimuth").isNotNull()
    inside = both & (F.col("class_elevation") == 0) & (F.col("class_azimuth") == 0)
    agg = e.groupBy("device_id", F.to_date("Time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(both, 1)).alias("with_target"),
        F.avg(F.when(both, F.abs("error_elevation"))).alias("mean_abs_elevation"),
        F.avg(F.when(both, F.abs("error_azimuth"))).alias("mean_abs_azimuth"),
        F.count(F.when(inside, 1)).alias("_inside"))
    return agg.select("device_id", "day", "records", "with_target", "mean_abs_elevation",
                      "mean_abs_azimuth",
                      F.when(F.col("with_target") > 0, F.col("_inside") / F.col("with_target"))
                      .alias("within_deadband"))


def stalled_runs(records: DataFrame, seconds: int = STALL_SECONDS) -> DataFrame:
    """Runs of consecutive records whose axis error stays beyond the deadband, as gaps and islands.

    A run id is the running count of records inside the deadband (or without a
    target) before each record; records of one run share it.  Adds ``last`` (the
    ordering of the run's final record) for callers that need to know whether a
    later record closed the run.
    """
    a = axis_errors(records).withColumn("_out", F.coalesce(F.abs("error") > F.lit(DEADBAND), F.lit(False)))
    a = a.withColumn("_brk", F.when(F.col("_out"), 0).otherwise(1)).withColumn("_day", day_chunk("Time"))
    a = running_sum(a, ["device_id", "axis"], "_day", RECORD_ORDER, "_brk", "_run")
    runs = a.filter("_out").groupBy("device_id", "axis", "_run").agg(
        F.min("Time").alias("start_time"), F.max("Time").alias("end_time"),
        F.count(F.lit(1)).alias("records"), F.max(F.abs("error")).alias("max_abs_error"),
        F.max(F.struct(*RECORD_ORDER)).alias("last"))
    return runs.filter(seconds_between(F.col("start_time"), F.col("end_time")) >= F.lit(seconds)).drop("_run")


def stalled_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least 120 s in which a tracker axis stays outside the deadband of its target."""
    return stalled_runs(_records(spark, folder)).drop("last")


def closed_stalled_moves(records: DataFrame) -> DataFrame:
    """Stalled runs that a later record of the same device has ended."""
    runs = stalled_runs(records)
    final = records.groupBy("device_id").agg(F.max(F.struct(*RECORD_ORDER)).alias("_final"))
    return runs.join(final, "device_id").filter(F.col("last") < F.col("_final")).drop("last", "_final")


# ---------------------------------------------------------------- sun

def with_site_sun(df: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Adds ``utc`` (instant) and ``sun`` (elevation, azimuth) for each row's local ``Time``."""
    zones = site_zones(devices, sites).select("device_id", "latitude", "longitude", "time_zone")
    utc_wall = local_to_utc_wall(F.col("Time"), F.col("time_zone"))
    return (df.join(zones, "device_id", "left")
            .withColumn("_utc_wall", utc_wall)
            .withColumn("utc", utc_wall_to_instant(F.col("_utc_wall")))
            .withColumn("sun", sun_expr(F.col("_utc_wall"), F.col("latitude"), F.col("longitude")))
            .drop("_utc_wall", "latitude", "longitude", "time_zone"))


def sun_position(spark: SparkSession, folder: str) -> DataFrame:
    """Solar elevation and azimuth at each telemetry record's site and instant."""
    r = with_site_sun(_records(spark, folder), _t(spark, folder, "devices"), _t(spark, folder, "sites"))
    return r.select("device_id", "line_no", "record_no", "utc",
                    F.col("sun.elevation").alias("sun_elevation"), F.col("sun.azimuth").alias("sun_azimuth"))


def target_vs_sun(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracker and day: how far logged targets lag the sun; stale, stowed and missing targets."""
    r = with_site_sun(_records(spark, folder), _t(spark, folder, "devices"), _t(spark, folder, "sites"))
    no_target = F.col("target_elevation") == F.lit(NO_TARGET)
    stow = (F.col("target_elevation") == F.lit(STOW_TARGET[0])) & (F.col("target_azimuth") == F.lit(STOW_TARGET[1]))
    rest = ~no_target & ~stow
    gap_el = F.abs(F.col("target_elevation") - F.col("sun.elevation"))
    gap_az = F.abs(shortest_arc(F.col("target_azimuth") - F.col("sun.azimuth")))
    return r.groupBy("device_id", F.to_date("Time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(no_target, 1)).alias("no_target"),
        F.count(F.when(stow, 1)).alias("stow"),
        F.avg(F.when(rest, gap_el)).alias("mean_gap_elevation"),
        F.avg(F.when(rest, gap_az)).alias("mean_gap_azimuth"))


# ---------------------------------------------------------------- commands

def decode_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded tracker commands as typed rows with validity."""
    return decode(_t(spark, folder, "tracker_commands"))


def valid_calibrations(spark: SparkSession, folder: str) -> DataFrame:
    """Angle fixes that are numbers within 0 to 360 degrees inclusive."""
    d = decode(_t(spark, folder, "tracker_commands"))
    ok = F.col("valid") & F.col("kind").isin("azimuth_fix", "elevation_fix") & F.col("value1").between(0, 360)
    return d.filter(ok).select("device_id", "Time", "line_no",
                               F.regexp_replace("kind", "_fix$", "").alias("axis"),
                               F.col("value1").alias("angle"))


def command_states(commands: DataFrame) -> DataFrame:
    """Commanded mode and target in force at each valid command, per device."""
    return states_at(decode(commands).filter("valid"))


def states_at(valid: DataFrame) -> DataFrame:
    """Commanded mode and target in force at each decoded valid command."""
    d = (valid.withColumn("_menu", F.when(F.col("kind") == "menu", F.col("letter")))
         .withColumn("_target", F.when(F.col("kind") == "target",
                                       F.struct(F.col("value1").alias("el"), F.col("value2").alias("az"))))
         .withColumn("_day", day_chunk("Time")))
    d = running_last(d, ["device_id"], "_day", ["Time", "line_no"], {"_mode": "_menu", "_tgt": "_target"})
    return d.select("device_id", "Time", "line_no", "kind", mode_of_letter(F.col("_mode")).alias("mode"),
                    F.col("_tgt.el").alias("target_elevation"), F.col("_tgt.az").alias("target_azimuth"))


def command_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mode and target in force at each valid logged tracker command."""
    return command_states(_t(spark, folder, "tracker_commands"))


def tracker_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Target a controller aims at for each valid command, from the sun and the commanded mode."""
    s = command_states(_t(spark, folder, "tracker_commands"))
    s = with_site_sun(s, _t(spark, folder, "devices"), _t(spark, folder, "sites"))
    tgt = commanded_target(F.col("mode"), F.col("sun.elevation"), F.col("sun.azimuth"))
    return s.select("device_id", "line_no", "mode", tgt.target_elevation.alias("target_elevation"),
                    tgt.target_azimuth.alias("target_azimuth"))


# ---------------------------------------------------------------- outages

def device_timeouts(devices: DataFrame) -> DataFrame:
    t = F.lit(DEFAULT_TIMEOUT_S)
    for link, seconds in LINK_TIMEOUT_S.items():
        t = F.when(F.col("link") == link, F.lit(seconds)).otherwise(t)
    return devices.select("device_id", t.alias("timeout_s"))


def outages(commands: DataFrame, devices: DataFrame) -> DataFrame:
    """Every silence between heartbeats longer than the device's link timeout.

    The silence after the last heartbeat counts up to the device's last command.
    """
    hb = heartbeats(commands).dropDuplicates(["device_id", "Time"]).withColumn("_day", day_chunk("Time"))
    hb = neighbour_value(hb, ["device_id"], "_day", ["Time"], "Time", "next_heartbeat", "next")
    as_of = commands.groupBy("device_id").agg(F.max("Time").alias("_as_of"))
    timeouts = device_timeouts(devices)
    hb = hb.join(as_of, "device_id", "left").join(timeouts, "device_id", "left").withColumn(
        "timeout_s", F.coalesce("timeout_s", F.lit(DEFAULT_TIMEOUT_S)))
    end = F.coalesce(F.col("next_heartbeat"), F.col("_as_of"))
    silence = seconds_between(F.col("Time"), end)
    return (hb.withColumn("silence_s", silence).filter(F.col("silence_s") > F.col("timeout_s"))
            .select("device_id", F.col("Time").alias("last_heartbeat"),
                    F.timestamp_add("SECOND", F.col("timeout_s"), F.col("Time")).alias("outage_start"),
                    "next_heartbeat", "silence_s"))


def heartbeat_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Link outages of every tracker: heartbeat silences longer than the link timeout."""
    return outages(_t(spark, folder, "tracker_commands"), _t(spark, folder, "devices"))


def device_outage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracker and day of outage start: outages, total and longest silence."""
    o = outages(_t(spark, folder, "tracker_commands"), _t(spark, folder, "devices"))
    return o.groupBy("device_id", F.to_date("outage_start").alias("day")).agg(
        F.count(F.lit(1)).alias("outages"), F.sum("silence_s").alias("silence_s"),
        F.max("silence_s").alias("longest_s"))


# ---------------------------------------------------------------- encoders

def _signed_pulses(counter: Column, before: Column, direction: Column) -> Column:
    """Pulses since the counter's previous value; a fallen counter restarted and counts from zero."""
    raw = F.when(before.isNull(), 0).when(counter < before, counter).otherwise(counter - before)
    return F.coalesce(F.when(direction == 1, raw).when(direction == -1, -raw), F.lit(0)).cast("bigint")


def axis_travel(counts: DataFrame) -> DataFrame:
    """Adds to each encoder row the axis' signed pulses so far and the calibrations it counts from.

    ``total`` sums the pulses up to the row.  ``fix`` is the latest valid calibration at or
    before it and ``earlier_fix`` the latest one before it, each with its angle, Time and total.
    Days are counted on their own; a summary with a row for each axis and day carries the
    counter, the total and the calibration from one day to the next.
    """
    keys, order = ["device_id", "axis"], ["Time", "line_no"]
    day = Window.partitionBy(*keys, "_day").orderBy(*order)
    so_far, ahead = (day.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    moved = _signed_pulses(F.col("counter"), F.lag("counter").over(day), F.col("direction"))
    fix = F.when(F.col("calibration").between(0, 360), F.struct(F.col("calibration").alias("angle"), "Time", "total"))
    df = (counts.withColumn("_day", day_chunk("Time")).withColumn("_moved", moved)
          .withColumn("total", F.sum("_moved").over(so_far)).withColumn("_fix", fix)
          .withColumn("fix", F.last("_fix", ignorenulls=True).over(so_far))
          .withColumn("earlier_fix", F.last("_fix", ignorenulls=True).over(ahead)))

    days = Window.partitionBy(*keys).orderBy("_day")
    past = days.rowsBetween(Window.unboundedPreceding, -1)
    at = F.struct(*order)
    shifted = lambda f, by: F.when(f.isNotNull(), F.struct(f["angle"].alias("angle"), f["Time"].alias("Time"),
                                                           (f["total"] + by).alias("total")))
    carried = (df.groupBy(*keys, "_day").agg(
        F.min_by(F.struct("counter", "direction"), at).alias("first"), F.max_by("counter", at).alias("last"),
        F.sum("_moved").alias("moved"), F.max_by("_fix", F.when(F.col("_fix").isNotNull(), at)).alias("f"))
        # The day's first row moved since the last row of the day before.
        .withColumn("step", _signed_pulses(F.col("first.counter"), F.lag("last").over(days), F.col("first.direction")))
        .withColumn("_start", F.col("step") + F.coalesce(F.sum(F.col("moved") + F.col("step")).over(past), F.lit(0)))
        .withColumn("_carried", F.last(shifted(F.col("f"), F.col("_start")), ignorenulls=True).over(past))
        .select(*keys, "_day", "_start", "_carried"))
    start = F.coalesce("_start", F.lit(0))
    return df.join(carried, [*keys, "_day"], "left").select(
        *counts.columns, (F.col("total") + start).alias("total"),
        *(F.coalesce(shifted(F.col(f), start), F.col("_carried")).alias(f) for f in ("fix", "earlier_fix")))


def counted_angle(fix: str) -> Column:
    """The angle of a calibration plus the pulses since, in [0, 360)."""
    return F.pmod(F.col(f"{fix}.angle") + (F.col("total") - F.col(f"{fix}.total")) / F.lit(PULSES_PER_DEGREE), F.lit(360.0))


def positions(counts: DataFrame) -> DataFrame:
    """Axis angle at each encoder row: the latest valid calibration plus the pulses since."""
    return axis_travel(counts).select("device_id", "axis", "Time", "line_no", counted_angle("fix").alias("position"))


def drifts(counts: DataFrame) -> DataFrame:
    """How far the counted angle of an axis was off at each valid calibration but its first."""
    turn = F.col("calibration") - F.col("counted")
    return (axis_travel(counts).where("calibration between 0 and 360 and earlier_fix is not null")
            .withColumn("counted", counted_angle("earlier_fix"))
            .select("device_id", "axis", "Time", "line_no", "calibration", "counted",
                    (F.pmod(turn + 180, F.lit(360.0)) - 180).alias("drift"),
                    (seconds_between(F.col("earlier_fix.Time"), F.col("Time")) / 3600).alias("hours")))


def calibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every tracker axis between calibrations, to plan when to calibrate again."""
    return drifts(_t(spark, folder, "encoder_counts"))


def encoder_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Axis angles of every tracker at every encoder row."""
    return positions(_t(spark, folder, "encoder_counts"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by tests

VALID_CALIBRATIONS_SQL = r"""
WITH c AS (SELECT device_id, Time, line_no, string_split(trim(command, E' \t\r\n'), ',') AS f
           FROM tracker_commands)
SELECT device_id, Time, line_no,
       CASE trim(f[1], E' \t\r\n') WHEN '2' THEN 'azimuth' ELSE 'elevation' END AS axis,
       TRY_CAST(trim(f[2], E' \t\r\n') AS DOUBLE) AS angle
FROM c
WHERE trim(f[1], E' \t\r\n') IN ('2', '3') AND len(f) = 2
  AND regexp_full_match(trim(f[2], E' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  AND TRY_CAST(trim(f[2], E' \t\r\n') AS DOUBLE) BETWEEN 0 AND 360
"""

HEARTBEAT_OUTAGES_SQL = r"""
WITH hb AS (SELECT DISTINCT device_id, Time FROM tracker_commands WHERE trim(command, E' \t\r\n') = '4,q'),
     timeouts AS (SELECT device_id, CASE WHEN link = 'serial' THEN 45 ELSE 25 END AS timeout_s FROM devices),
     as_of AS (SELECT device_id, max(Time) AS as_of FROM tracker_commands GROUP BY device_id),
     seq AS (SELECT device_id, Time, lead(Time) OVER (PARTITION BY device_id ORDER BY Time) AS nxt FROM hb),
     gaps AS (
       SELECT s.device_id, s.Time, s.nxt, coalesce(t.timeout_s, 25) AS timeout_s,
              date_diff('microsecond', s.Time, coalesce(s.nxt, a.as_of)) / 1e6 AS silence_s
       FROM seq s LEFT JOIN timeouts t USING (device_id) LEFT JOIN as_of a USING (device_id))
SELECT device_id, Time AS last_heartbeat, Time + to_seconds(timeout_s) AS outage_start,
       nxt AS next_heartbeat, silence_s
FROM gaps WHERE silence_s > timeout_s
"""

DEVICE_OUTAGE_SUMMARY_SQL = f"""
WITH outages AS ({HEARTBEAT_OUTAGES_SQL})
SELECT device_id, CAST(outage_start AS DATE) AS day, count(*) AS outages, sum(silence_s) AS silence_s,
       max(silence_s) AS longest_s
FROM outages GROUP BY 1, 2
"""

EXTRACT_BOARD_TELEMETRY_SQL = r"""
WITH m AS (SELECT DISTINCT device_id, Time, line_no, message FROM board_messages WHERE message <> 'no_data'),
pieces AS (
  SELECT device_id, Time, line_no, p.i, p.piece
  FROM (SELECT device_id, Time, line_no, regexp_split_to_array(message, '[\r\n]') AS arr FROM m),
       LATERAL (SELECT generate_subscripts(arr, 1) AS i, unnest(arr) AS piece) AS p),
kept AS (
  SELECT device_id, Time, line_no, i, string_split(regexp_extract(piece, 'gyro:(.*)$', 1), ',') AS f
  FROM pieces WHERE contains(piece, 'gyro:')),
ok AS (
  SELECT * FROM kept
  WHERE len(f) = 5 AND len(list_filter(f, lambda x: regexp_full_match(trim(x, E' \t\r\n\x0B\f'),
                                           '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))) = 5)
SELECT device_id, Time, line_no,
       CAST(row_number() OVER (PARTITION BY device_id, line_no ORDER BY i) - 1 AS INTEGER) AS record_no,
       CAST(trim(f[1], E' \t\r\n\x0B\f') AS DOUBLE) AS elevation, CAST(trim(f[2], E' \t\r\n\x0B\f') AS DOUBLE) AS azimuth,
       CAST(trim(f[3], E' \t\r\n\x0B\f') AS DOUBLE) AS yaw, CAST(trim(f[4], E' \t\r\n\x0B\f') AS DOUBLE) AS target_elevation,
       CAST(trim(f[5], E' \t\r\n\x0B\f') AS DOUBLE) AS target_azimuth
FROM ok
"""

TRACKING_ACCURACY_DAILY_SQL = f"""
WITH r AS ({EXTRACT_BOARD_TELEMETRY_SQL}),
e AS (SELECT device_id, Time,
             CASE WHEN target_elevation <> -999 THEN target_elevation - elevation END AS ee,
             CASE WHEN target_azimuth <> -999 THEN target_azimuth - azimuth END AS ea FROM r)
SELECT device_id, CAST(Time AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE ee IS NOT NULL AND ea IS NOT NULL) AS with_target,
       avg(abs(ee)) FILTER (WHERE ee IS NOT NULL AND ea IS NOT NULL) AS mean_abs_elevation,
       avg(abs(ea)) FILTER (WHERE ee IS NOT NULL AND ea IS NOT NULL) AS mean_abs_azimuth,
       CASE WHEN count(*) FILTER (WHERE ee IS NOT NULL AND ea IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE ee IS NOT NULL AND ea IS NOT NULL AND abs(ee) <= 0.1 AND abs(ea) <= 0.1))::DOUBLE
         / count(*) FILTER (WHERE ee IS NOT NULL AND ea IS NOT NULL) END AS within_deadband
FROM e GROUP BY 1, 2
"""

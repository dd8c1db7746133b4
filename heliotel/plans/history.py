"""Reports that bring several feeds together: site history, tracking sessions, revised readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.functions.times import local_to_utc_wall, seconds_between, utc_wall_to_epoch_micros
from heliotel.functions.tracker import mode_of_letter
from heliotel.operators.sequences import day_chunk, neighbour_value, running_last
from heliotel.plans import feeds, ingest, meters
from heliotel.plans.keys import weather_by_utc
from heliotel.plans.tracker import command_states, outages, with_errors
from heliotel.sources import daq, engine, irradiance, weather
from heliotel.sources.board import telemetry_records
from heliotel.sources.commands import decode_commands
from heliotel.sources.landed import FILE_ORDER
from heliotel.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


# ---------------------------------------------------------------- site history

def hourly_by_site(readings: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly values per site and UTC hour of readings with a local ``Time``.

    Every reading carries the value of its own feed and null for the others, so one
    aggregation serves all feeds and none multiplies another's readings.
    """
    zones = feeds.site_zones(devices, sites).select("device_id", "site_id", "time_zone")
    micros = utc_wall_to_epoch_micros(local_to_utc_wall(F.col("Time"), F.col("time_zone")))
    return (readings.join(zones, "device_id").withColumn("_at", micros).where("_at is not null")
            .groupBy("site_id", F.timestamp_micros(F.col("_at") - F.pmod("_at", F.lit(HOUR_MICROS))).alias("hour"))
            .agg(F.avg("outdoor_f").alias("outdoor_f"), F.avg("irradiance_w_m2").alias("irradiance_w_m2"),
                 F.avg("engine_power_w").alias("engine_power_w"), F.sum("meter_wh").alias("meter_wh"),
                 F.avg("within_deadband").alias("within_deadband")))


def within_deadband() -> Column:
    """1 if both axes are within the deadband, 0 if not, null without both errors."""
    return F.when(F.col("error_elevation").isNotNull() & F.col("error_azimuth").isNotNull(),
                  ((F.col("class_elevation") == 0) & (F.col("class_azimuth") == 0)).cast("double"))


def site_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Weather, irradiance, engine power, production and tracking of each site by the hour."""
    t = lambda name: read_table(spark, folder, name)
    delta = F.col("delta")
    parts = [
        feeds.load_weather_exports(t("weather_lines"))[0].select("device_id", "Time", F.col("Outdoor_temperature").alias("outdoor_f")),
        ingest.merge_irradiance_store(spark, folder).select("device_id", "Time", F.col("Data").alias("irradiance_w_m2")),
        feeds.load_engine_exports(t("engine_lines"))[0].select("device_id", "Time", F.col("Power_W").alias("engine_power_w")),
        meters.meter_counter_deltas(spark, folder).select("device_id", "Time", F.when(delta >= 0, delta).alias("meter_wh")),
        with_errors(telemetry_records(t("board_messages"))).select("device_id", "Time", within_deadband().alias("within_deadband")),
    ]
    readings = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return hourly_by_site(readings, t("devices"), t("sites"))


# ---------------------------------------------------------------- tracking sessions

def tracking_sessions(states: DataFrame) -> DataFrame:
    """Where tracking starts and stops: device_id, Time, line_no, starts, end_time and end_mode."""
    order = ["Time", "line_no"]
    df = states.select("device_id", *order, "mode", F.coalesce(F.col("mode") == "track", F.lit(False)).alias("starts"),
                       day_chunk("Time").alias("_day"))
    df = neighbour_value(df, ["device_id"], "_day", order, "starts", "_before")
    turns = (df.where(F.col("starts") != F.coalesce("_before", F.lit(False)))
             .withColumn("_turn", F.struct("Time", "mode")))
    turns = neighbour_value(turns, ["device_id"], "_day", order, "_turn", "_end", "next")
    return turns.select("device_id", *order, "starts", F.col("_end.Time").alias("end_time"), F.col("_end.mode").alias("end_mode"))


def session_report(commands: DataFrame, messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Each tracking session with its telemetry and the link outages that began in it.

    Turns, telemetry and outages form one sequence per device, in which every row takes
    the latest turn at or before it; so no session is compared with all records.
    """
    turns = tracking_sessions(command_states(commands))
    errors = with_errors(telemetry_records(messages)).select(
        "device_id", "Time", F.lit(1).alias("_records"), within_deadband().alias("_within"),
        F.when(within_deadband().isNotNull(), F.abs("error_elevation")).alias("_elevation"),
        F.when(within_deadband().isNotNull(), F.abs("error_azimuth")).alias("_azimuth"))
    failed = outages(commands, devices).select("device_id", F.col("outage_start").alias("Time"), F.lit(1).alias("_outages"))
    marks = turns.select("device_id", "Time", "line_no", F.struct("line_no", "starts").alias("_turn"))
    rows = (marks.unionByName(errors, allowMissingColumns=True).unionByName(failed, allowMissingColumns=True)
            .withColumn("_day", day_chunk("Time")).withColumn("_event", F.col("_turn").isNull()))
    rows = running_last(rows, ["device_id"], "_day", ["Time", "_event", "line_no"], {"_session": "_turn"})
    found = (rows.where("_event and _session.starts").groupBy("device_id", F.col("_session.line_no").alias("line_no"))
             .agg(F.sum("_records").alias("records"), F.avg("_elevation").alias("mean_abs_elevation"),
                  F.avg("_azimuth").alias("mean_abs_azimuth"), F.avg("_within").alias("within_deadband"),
                  F.sum("_outages").alias("outages")))
    return (turns.where("starts").join(found, ["device_id", "line_no"], "left")
            .select("device_id", "line_no", F.col("Time").alias("start_time"), "end_time", "end_mode",
                    F.coalesce("records", F.lit(0)).alias("records"), "mean_abs_elevation", "mean_abs_azimuth",
                    "within_deadband", F.coalesce("outages", F.lit(0)).alias("outages")))


def tracker_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """When each tracker followed the sun, how well it pointed and how often its link failed."""
    return session_report(*(read_table(spark, folder, n) for n in ("tracker_commands", "board_messages", "devices")))


# ---------------------------------------------------------------- revised readings

def revisions(readings: DataFrame, target: str, columns: list[tuple[str, Column]]) -> DataFrame:
    """Keys whose first and last valid line, in file order, differ in any of the named columns.

    Values are compared as converted: numbers by value, null equal to null only.
    """
    at = F.struct(*FILE_ORDER)
    # Adding zero makes negative zero equal to zero.
    text = lambda c, kind: (c + F.lit(0.0) if kind == "double" else c).cast("string")
    kinds = dict(readings.select(*(c.alias(n) for n, c in columns)).dtypes)
    line = F.struct("path", "line_no", F.array(*(text(c, kinds[n]) for n, c in columns)).alias("v"))
    names = F.array(*(F.lit(n) for n, _ in columns))
    changed = F.filter(F.zip_with(names, F.arrays_zip(F.col("first.v").alias("x"), F.col("last.v").alias("y")),
                                  lambda n, v: F.when(~v["x"].eqNullSafe(v["y"]), n)), lambda n: n.isNotNull())
    return (readings.where("valid").groupBy("device_id", "Time")
            .agg(F.count("*").alias("deliveries"), F.min_by(line, at).alias("first"), F.max_by(line, at).alias("last"))
            .where("deliveries > 1").withColumn("changed", F.array_sort(changed)).where(F.size("changed") > 0)
            .select(F.lit(target).alias("target"), "device_id", "Time", "deliveries", "changed",
                    F.col("first.path").alias("first_path"), F.col("first.line_no").alias("first_line_no"),
                    F.col("last.path").alias("last_path"), F.col("last.line_no").alias("last_line_no")))


def revised_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that were delivered again with other values, which loads ignore as the first one wins."""
    t = lambda name: read_table(spark, folder, name)
    plain = lambda names: [(n, F.col(n)) for n in names]
    scans = daq.daq_scans(t("daq_lines"))
    parts = [
        revisions(engine.engine_readings(engine.engine_export_lines(t("engine_lines"))), "engine",
                  plain(n for n, _ in engine.ENGINE_COLUMNS)),
        revisions(weather.weather_readings(t("weather_lines")), "weather", plain(weather.WEATHER_COLUMNS)),
        revisions(irradiance.irradiance_readings(t("irradiance_lines")), "pyro", plain(["Data"])),
        *(revisions(scans.where(F.col("daq_table") == table), table, [(n, daq.channel(n)) for n in names])
          for table, names in daq.DAQ_CHANNELS.items()),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- tracking lost to outages

def lost_tracking(commands: DataFrame, records: DataFrame, devices: DataFrame) -> DataFrame:
    """Times in which a tracker stood idle because its link had failed while it was told to track.

    A controller stops at the start of an outage and waits for its next menu command, even if the link returns
    before.  Each command to track can so be ended by one outage at most.
    """
    order = ["Time", "line_no"]
    menus = decode_commands(commands).where("valid and kind = 'menu'").select("device_id", "Time", "line_no", "letter").withColumns(
        {"day": day_chunk("Time"), "own": F.struct("Time", "letter")})
    menus = neighbour_value(menus, ["device_id"], "day", order, "own", "next", "next")
    failed = outages(commands, devices).select(
        "device_id", F.col("outage_start").alias("Time"), F.lit(2**63 - 1).alias("line_no"), F.lit(None).alias("menu"))
    events = menus.select("device_id", "Time", "line_no", F.struct("Time", "line_no", "letter", "next").alias("menu")).unionByName(failed)
    events = running_last(events.withColumn("day", day_chunk("Time")), ["device_id"], "day", order, {"latest": "menu"})
    stops = (events.where("menu is null and latest.letter = 't'").groupBy("device_id", "latest.Time", "latest.line_no")
             .agg(F.min(events["Time"]).alias("stopped_at"), F.first("latest.next").alias("next"))
             .join(commands.groupBy("device_id").agg(F.max("Time").alias("last")), "device_id")
             .select("device_id", "stopped_at", F.col("next.Time").alias("next_command_at"), mode_of_letter(F.col("next.letter")).alias("next_mode"),
                     F.coalesce("next.Time", "last").alias("end")))
    # Records meet the stops of their own day, so a busy tracker is spread over many tasks.
    days = stops.select("device_id", "stopped_at", "end", F.explode(F.sequence(F.to_date("stopped_at"), F.to_date("end"))).alias("day"))
    sent = (records.select("device_id", "Time", day_chunk("Time").alias("day")).join(days, ["device_id", "day"])
            .where("Time >= stopped_at and Time < end").groupBy("device_id", "stopped_at").agg(F.count("*").alias("records")))
    return stops.join(sent, ["device_id", "stopped_at"], "left").select(
        "device_id", "stopped_at", "next_command_at", "next_mode", seconds_between(F.col("stopped_at"), F.col("end")).cast("double").alias("lost_s"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def tracking_lost_to_outages(spark: SparkSession, folder: str) -> DataFrame:
    """How long trackers stood idle after link outages, until they were commanded again."""
    t = lambda name: read_table(spark, folder, name)
    return lost_tracking(t("tracker_commands"), telemetry_records(t("board_messages")), t("devices"))


# ---------------------------------------------------------------- missing weather readings

SLOT_S, DAY_SLOTS, EXPORT_STARTS = 300, 288, 48


def reexport_plan(readings: DataFrame) -> DataFrame:
    """The fewest daily exports that cover every missing 5-minute slot of each station (device_id, utc).

    An export of run date D covers the two days that start at 04:00 UTC of the day before D.  So of each row of
    consecutive such days with gaps, every other one is the first of an export.
    """
    slot = F.floor(utc_wall_to_epoch_micros(F.col("utc")) / (SLOT_S * 1_000_000))
    slots = readings.select("device_id", slot.alias("slot")).distinct().withColumn("day", F.floor((F.col("slot") - EXPORT_STARTS) / DAY_SLOTS))
    held = slots.groupBy("device_id", "day").agg(F.count("*").alias("held"), F.min("slot").alias("first"), F.max("slot").alias("last"))
    begins = F.col("day") * DAY_SLOTS + EXPORT_STARTS
    due = F.least("last", begins + DAY_SLOTS - 1) - F.greatest("first", begins) + 1
    gaps = (held.groupBy("device_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("day").alias("lo"), F.max("day").alias("hi"))
            .select("device_id", "first", "last", F.explode(F.sequence("lo", "hi")).alias("day"))
            .join(held.select("device_id", "day", "held"), ["device_id", "day"], "left")
            .select("device_id", "day", (due - F.coalesce("held", F.lit(0))).alias("missing")).where("missing > 0"))
    station = Window.partitionBy("device_id").orderBy("day")
    row = gaps.withColumn("row", F.col("day") - F.row_number().over(station))
    within = Window.partitionBy("device_id", "row").orderBy("day")
    chosen = row.withColumns({"place": F.row_number().over(within), "missing": F.col("missing") + F.coalesce(F.lead("missing").over(within), F.lit(0))})
    return chosen.where("place % 2 = 1").select(
        "device_id", F.date_from_unix_date(F.col("day").cast("int") + 1).alias("run_date"), F.col("missing").cast("bigint").alias("missing"))


def weather_reexport_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which daily weather exports to download again so that no reading of any station is missing."""
    t = lambda name: read_table(spark, folder, name)
    zones = feeds.site_zones(t("devices"), t("sites")).select("device_id", "time_zone")
    return reexport_plan(weather_by_utc(t("weather_lines"), zones)[0].withColumnRenamed("_utc", "utc"))

"""Jobs over landed instrument files: reading, parsing, cleaning and loading.

Every job takes a Spark session and the folder holding the tables and returns a
DataFrame.  Jobs that write (stored tables, CSV copies, quarantine) write into a
new folder under the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.text import normalize_header, split_dish_fields
from heliotel.functions.times import (combine_date_time, format_iso, format_spaced,
                                      instant_to_utc_wall, local_to_utc_wall, ntz_literal,
                                      parse_day_first, parse_log_time, parse_mixed, time_key)
from heliotel.operators.incremental import (batch_dates, batch_range, date_bounds, latest_row, merge_new,
                                            new_rows, stored_keys)
from heliotel.plans import feeds
from heliotel.session import work_folder
from heliotel.sources import daq, dish, engine, irradiance, meter, weather
from heliotel.sources.files import newest_file, route_files, select_files
from heliotel.sources.landed import data_lines
from heliotel.sources.store import (append_rejected, append_table, read_clean_csv, read_stored, write_clean_csv)
from heliotel.sources.tables import read_table
from heliotel.sources.weather import MISSING_MARKER, WEATHER_COLUMNS, stored_weather_name


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- readers

def read_engine_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Engine exports in long form: one row per data line and header field."""
    return engine.engine_fields_long(_t(spark, folder, "engine_lines"))


def read_daq_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Logger exports in long form for the kept positions 1 to 9."""
    return daq.daq_fields_long(_t(spark, folder, "daq_lines"))


def read_weather_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Weather exports in long form: header, unquoted field text per data line."""
    return weather.weather_fields_long(_t(spark, folder, "weather_lines"))


def read_irradiance_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Date, Time and Data text of each pyranometer data line."""
    return irradiance.irradiance_fields(_t(spark, folder, "irradiance_lines")).select(
        "device_id", "path", "line_no", "date_text", "time_text", "data_text")


def read_dish_log(spark: SparkSession, folder: str) -> DataFrame:
    """First tab-separated field of each non-blank tracker log line."""
    return dish.first_tab_field(_t(spark, folder, "dish_log_lines"))


def read_meter_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every meter reading of every distinct response, parsed with a declared schema."""
    return meter.all_readings(_t(spark, folder, "meter_responses"))


# ---------------------------------------------------------------- files

def select_export_files(spark: SparkSession, folder: str, table: str = "engine_lines",
                        contains: str = ".tsv", pick: str = "all") -> DataFrame:
    """Landed files of one feed whose lower-cased name contains ``contains``."""
    return select_files(read_table(spark, folder, table), contains, pick)


def newest_weather_export(spark: SparkSession, folder: str) -> DataFrame:
    """Most recently modified weather export per station (name containing '_')."""
    return newest_file(read_table(spark, folder, "weather_lines"), "_")


def route_daq_files(spark: SparkSession, folder: str) -> DataFrame:
    """Target logger table of each thermocouple export file."""
    return route_files(read_table(spark, folder, "daq_lines")).select(
        "device_id", "path", "modified_at", "daq_table")


# ---------------------------------------------------------------- headers and cleaning

def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored names of engine, logger and pyranometer headers, flagging collisions in a file."""
    from heliotel.sources.landed import header_of

    parts = [
        header_of(_t(spark, folder, "engine_lines"), engine.HEADER_LINE, engine.split_tabs),
        header_of(_t(spark, folder, "daq_lines"), daq.HEADER_LINE, daq.split_commas),
        header_of(_t(spark, folder, "irradiance_lines"), irradiance.HEADER_LINE,
                  irradiance.split_commas),
    ]
    names = parts[0].unionByName(parts[1]).unionByName(parts[2])
    names = names.select("path", F.explode("raw_header").alias("raw")).withColumn(
        "normalized", normalize_header(F.col("raw")))
    per_file = names.groupBy("path", "normalized").agg(F.countDistinct("raw").alias("_n"))
    flagged = names.join(per_file, ["path", "normalized"]).withColumn("_c", F.col("_n") > 1)
    return flagged.groupBy("raw", "normalized").agg(F.bool_or("_c").alias("collides"))


def rename_weather_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weather column for each raw station header, and whether it is a known column."""
    heads = weather.weather_headers(_t(spark, folder, "weather_lines"))
    raw = heads.select(F.explode("raw_header").alias("raw")).distinct()
    stored = stored_weather_name(F.col("raw"))
    known = stored.isin("Time", *WEATHER_COLUMNS)
    return raw.select("raw", stored.alias("stored"), known.alias("known"))


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Weather cells in long form with the exact '---' marker replaced by null."""
    long = weather.weather_fields_long(_t(spark, folder, "weather_lines"))
    return long.select("path", "line_no", "header",
                       F.when(F.col("field") != MISSING_MARKER, F.col("field")).alias("field"))


def dish_field_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of each tracker log line split on runs of ',', ';' and ':'."""
    return dish.split_pieces(_t(spark, folder, "dish_log_lines"))


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker log fields named by position, yaw and extra fields dropped."""
    return dish.named_fields(_t(spark, folder, "dish_log_lines"))


def drop_incomplete_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file and field position, whether every line has a value there.

    One aggregate per file (shortest and longest line) replaces a per-column null
    count; positions beyond the shortest line are the ones a whole-file load drops.
    """
    lines = _t(spark, folder, "dish_log_lines")
    sizes = lines.groupBy("path").agg(F.min(F.size(split_dish_fields(F.col("line")))).alias("lo"),
                                      F.max(F.size(split_dish_fields(F.col("line")))).alias("hi"))
    return sizes.select("path", F.explode(F.sequence(F.lit(1), F.col("hi"))).alias("position"),
                        "lo").select("path", F.col("position").cast("int"),
                                     (F.col("position") <= F.col("lo")).alias("complete"))


def keep_numeric_dish_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker log lines whose five angle fields (yaw included) are all numbers."""
    lines = _t(spark, folder, "dish_log_lines")
    return lines.filter(dish.numeric_line(split_dish_fields(F.col("line")))).select("path", "line_no")


def conform_engine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of each engine data line against the engine table's rules, with reasons."""
    return engine.engine_readings(_t(spark, folder, "engine_lines")).select(
        "path", "line_no", "valid", "reasons")


def conform_meter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of each distinct meter response against the meter table, with reasons."""
    first = meter.first_readings(_t(spark, folder, "meter_responses"))
    reasons = F.array_sort(F.filter(F.array(
        F.when(~F.col("parses"), F.lit("parse")),
        F.when(F.col("parses") & ~F.col("has_reading"), F.lit("no_reading")),
        F.when(F.col("has_reading") & ~F.col("value_ok"), F.lit("value")),
        F.when(F.col("has_reading") & ~F.col("read_at_ok"), F.lit("read_at"))),
        lambda x: x.isNotNull()))
    valid = F.size(reasons) == 0
    return first.select("path", valid.alias("valid"), reasons.alias("reasons"),
                        F.when(valid, F.col("value")).alias("power_produced"),
                        F.lit(None).cast("int").alias("battery_level"))


# ---------------------------------------------------------------- times

def parse_day_first_times(spark: SparkSession, folder: str) -> DataFrame:
    """Day-first time text of each engine data line and its parsed wall clock."""
    rec = engine.engine_records(_t(spark, folder, "engine_lines"))
    text = F.get(F.col("fields"), F.lit(0))
    return rec.select("path", "line_no", text.alias("text"), parse_day_first(text).alias("Time"))


def parse_mixed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Weather and logger time text parsed month first, weekday and zone ignored."""
    w = weather.weather_records(_t(spark, folder, "weather_lines"))
    w = w.select("path", "line_no", F.get(F.col("fields"), F.array_position("header", F.lit("Time"))
                                          .cast("int") - 1).alias("text"))
    d = data_lines(_t(spark, folder, "daq_lines"), daq.HEADER_LINE).select(
        "path", "line_no", F.get(daq.split_commas(F.col("text")), F.lit(daq.FIRST_KEPT)).alias("text"))
    both = w.unionByName(d)
    return both.select("path", "line_no", "text", parse_mixed(F.col("text")).alias("Time"))


def pyranometer_times(spark: SparkSession, folder: str) -> DataFrame:
    """Pyranometer Date and Time text joined and parsed month first."""
    f = irradiance.irradiance_fields(_t(spark, folder, "irradiance_lines"))
    return f.select("path", "line_no", combine_date_time(F.col("date_text"), F.col("time_text")).alias("Time"))


def parse_log_times(spark: SparkSession, folder: str) -> DataFrame:
    """Leading yyyy-MM-dd-HH-mm-ss stamp of every tracker log line (blank lines give null)."""
    lines = _t(spark, folder, "dish_log_lines")
    head = F.get(split_dish_fields(F.col("line")), F.lit(0))
    return lines.select("path", "line_no", parse_log_time(head).alias("Time"))


def truncate_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-second keys of logger readings as text, with how many lines share each key."""
    lines = _t(spark, folder, "daq_lines")
    d = data_lines(lines, daq.HEADER_LINE)
    t = parse_mixed(F.get(daq.split_commas(F.col("text")), F.lit(daq.FIRST_KEPT)))
    prefix = F.regexp_extract(F.regexp_extract("path", r"([^/]*)$", 1), r"^(DAQ1|DAQ 2|DAQ 3)", 1)
    keyed = d.select("device_id", "path", "line_no", prefix.alias("prefix"),
                     time_key(t).alias("key")).filter(F.col("key").isNotNull())
    counts = keyed.groupBy("prefix", "device_id", "key").agg(F.count(F.lit(1)).alias("collisions"))
    return keyed.join(counts, ["prefix", "device_id", "key"]).select(
        "path", "line_no", "key", format_iso(F.col("key")).alias("iso"),
        format_spaced(F.col("key")).alias("spaced"), "collisions")


# ---------------------------------------------------------------- irradiance loads

def dedup_first_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Winning engine line per (device_id, second): the first in file order, with the line count."""
    rec = engine.engine_records(_t(spark, folder, "engine_lines"))
    pos = F.array_position("header", F.lit("Time")).cast("int") - 1
    t = time_key(parse_day_first(F.get(F.col("fields"), pos)))
    keyed = rec.select("device_id", "path", "modified_at", "line_no", t.alias("Time")).filter(
        F.col("Time").isNotNull())
    best = keyed.groupBy("device_id", "Time").agg(
        F.min(F.struct("modified_at", "path", "line_no")).alias("w"), F.count(F.lit(1)).alias("lines"))
    return best.select("device_id", "Time", F.col("w.path").alias("path"),
                       F.col("w.line_no").alias("line_no"), "lines")


def batch_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading date and reading count of each landed pyranometer file."""
    readings = irradiance.irradiance_readings(_t(spark, folder, "irradiance_lines")).filter("valid")
    return date_bounds(readings, by=["path", "device_id"])


def stored_keys_scan(spark: SparkSession, folder: str, first_date: dt.date | None = None,
                     last_date: dt.date | None = None) -> DataFrame:
    """Distinct stored (device_id, second) keys within a date range; Data is never read.

    Without explicit dates the range is that of the landed pyranometer readings,
    the range a new-row check needs.
    """
    if first_date is None or last_date is None:
        readings = irradiance.irradiance_readings(_t(spark, folder, "irradiance_lines")).filter("valid")
        lo, hi = batch_range(readings)
        first_date, last_date = first_date or lo, last_date or hi
    return stored_keys(_t(spark, folder, "irradiance_store"), first_date, last_date)


def latest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent stored irradiance reading per device (ties: greatest Data)."""
    store = read_table(spark, folder, "irradiance_store")
    return latest_row(store, ["device_id"], ["Time", "Data"], ["Time", "Data"])


def new_irradiance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned landed pyranometer readings whose (device, second) is not stored yet."""
    rows, _ = feeds.load_irradiance_exports(_t(spark, folder, "irradiance_lines"),
                                            _t(spark, folder, "irradiance_store"))
    return rows


def merge_irradiance_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored irradiance history after a load: every stored row plus the unseen readings."""
    store = _t(spark, folder, "irradiance_store")
    rows, _ = irradiance.irradiance_rows(_t(spark, folder, "irradiance_lines"))
    return merge_new(store, rows.select("device_id", "Time", "Data"))


# ---------------------------------------------------------------- feed loads with writes

def _materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes a result once to the shared work folder and reads it back (cuts lineage)."""
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _load(spark: SparkSession, readings: DataFrame, stored: DataFrame | list | None, feed: str,
          columns: list[str], label, store: str, keys=("device_id", "Time"), precision: str = "second") -> DataFrame:
    """Parses once, appends the rejected lines, and returns the new rows, frozen.

    The parsed lines are written once to the shared work folder, so rows,
    rejects and the date range used to prune the stored side all read that copy
    instead of parsing again; the new rows are written once more before they are
    appended to the very table they were compared with.
    """
    from heliotel.sources.landed import rows_and_rejects

    parsed = _materialize(spark, readings, f"{feed}-parsed")
    rows, rejected = rows_and_rejects(parsed, list(keys), columns, label)
    append_rejected(rejected, store, f"{feed}_rejected")
    dates = batch_dates(parsed.filter("valid"))
    return _materialize(spark, new_rows(rows, stored, keys=keys, dates=dates, precision=precision), f"{feed}-batch")


def load_engine_exports(spark: SparkSession, folder: str, store: str | None = None,
                        precision: str = "second") -> DataFrame:
    """Loads every engine export into the engine table of ``store``; returns the rows appended.

    Reloading the same files appends nothing: rows are checked against the
    stored keys.  Invalid lines go to the ``engine_rejected`` quarantine table.
    """
    store = store or work_folder(spark, "store")
    readings = engine.engine_readings(engine.engine_export_lines(_t(spark, folder, "engine_lines")), precision)
    batch = _load(spark, readings, read_stored(spark, store, "engine", dated=True), "engine",
                  engine.ENGINE_TABLE_COLUMNS, "engine", store, precision=precision)
    append_table(batch, store, "engine")
    return batch


def load_weather_exports(spark: SparkSession, folder: str, store: str | None = None,
                         precision: str = "second") -> DataFrame:
    """Loads weather exports into the weather table; returns the rows appended."""
    store = store or work_folder(spark, "store")
    readings = weather.weather_readings(_t(spark, folder, "weather_lines"), precision)
    batch = _load(spark, readings, read_stored(spark, store, "weather", dated=True), "weather",
                  weather.WEATHER_TABLE_COLUMNS, "weather", store, precision=precision)
    append_table(batch, store, "weather")
    return batch


def load_irradiance_exports(spark: SparkSession, folder: str, store: str | None = None,
                            precision: str = "second") -> DataFrame:
    """Appends the unseen landed pyranometer readings to a copy of the stored history.

    The given ``irradiance_store`` is never modified: the new rows are written
    to the ``pyro`` table of ``store`` (its appended part) and returned.
    """
    store = store or work_folder(spark, "store")
    history = [_t(spark, folder, "irradiance_store"), read_stored(spark, store, "pyro", dated=True)]
    readings = irradiance.irradiance_readings(_t(spark, folder, "irradiance_lines"), precision)
    batch = _load(spark, readings, history, "pyro", ["device_id", "Time", "Data"], "pyro", store, precision=precision)
    append_table(batch, store, "pyro")
    return batch


def load_daq_exports(spark: SparkSession, folder: str, store: str | None = None,
                     precision: str = "second") -> DataFrame:
    """Loads logger exports into the daq1, daq2 and daq3 tables; returns stored readings in long form."""
    store = store or work_folder(spark, "store")
    tables = {t: read_stored(spark, store, t, dated=True) for t in daq.DAQ_CHANNELS}
    stored = [k.select(F.lit(t).alias("daq_table"), "device_id", "Time", "date") for t, k in tables.items() if k is not None]
    readings = daq.daq_scans(_t(spark, folder, "daq_lines"), precision)
    batch = _load(spark, readings, stored, "daq", ["daq_table", "device_id", "Time", "channels"],
                  F.col("daq_table"), store, keys=("daq_table", "device_id", "Time"), precision=precision)
    for table in daq.DAQ_CHANNELS:
        append_table(daq.daq_wide(batch, table), store, table)
    return daq.daq_long(batch)


def load_dish_logs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Loads tracker log files into dish_status; returns the rows appended."""
    store = store or work_folder(spark, "store")
    readings = dish.dish_readings(_t(spark, folder, "dish_log_lines"))
    batch = _load(spark, readings, read_stored(spark, store, "dish_status", dated=True), "dish_status",
                  dish.DISH_TABLE_COLUMNS, "dish_status", store)
    append_table(batch, store, "dish_status")
    return batch


def rejected_lines_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every landed data line a feed load rejects, with its reasons, written to a quarantine table."""
    store = store or work_folder(spark, "store")
    parts = [
        engine.engine_rows(_t(spark, folder, "engine_lines"))[1],
        weather.weather_rows(_t(spark, folder, "weather_lines"))[1],
        irradiance.irradiance_rows(_t(spark, folder, "irradiance_lines"))[1],
        daq.daq_rows(_t(spark, folder, "daq_lines"))[1],
        dish.dish_rows(_t(spark, folder, "dish_log_lines"))[1],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    append_rejected(out, store, "quarantine")
    held = read_stored(spark, store, "quarantine")
    return out.drop("date") if held is None else held


def load_all_feeds(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Runs every file-feed load into one store, isolating failures.

    The five loads are independent Spark jobs submitted together from a small
    thread pool, so the cluster works on all of them at once.  Returns one row
    per target table with rows written, lines rejected and 'ok' or 'failed'; a
    failing feed does not stop the others.  Rejected lines are those of the landed
    files given now, however often they were loaded before.
    """
    from concurrent.futures import ThreadPoolExecutor

    store = store or work_folder(spark, "store")

    def run(targets, job, rejected_table, landed):
        try:
            out = job(spark, folder, store)
            rejected = read_stored(spark, store, rejected_table)
            if rejected is not None:
                rejected = rejected.join(_t(spark, folder, landed).select("path").distinct(), "path", "left_semi")
            if targets == ["daq1", "daq2", "daq3"]:
                counts = {r["daq_table"]: r["n"] for r in
                          out.select("daq_table", "device_id", "Time").distinct()
                          .groupBy("daq_table").agg(F.count(F.lit(1)).alias("n")).collect()}
                rej = {r["feed"]: r["n"] for r in rejected.groupBy("feed").agg(
                    F.count(F.lit(1)).alias("n")).collect()} if rejected is not None else {}
                return [(t, counts.get(t, 0), rej.get(t, 0), "ok") for t in targets]
            n_rej = rejected.count() if rejected is not None else 0
            return [(targets[0], out.count(), n_rej, "ok")]
        except Exception:
            logging.getLogger(__name__).exception("The load of %s failed", ", ".join(targets))
            return [(t, 0, 0, "failed") for t in targets]

    plan = [(["engine"], load_engine_exports, "engine_rejected", "engine_lines"),
            (["weather"], load_weather_exports, "weather_rejected", "weather_lines"),
            (["pyro"], load_irradiance_exports, "pyro_rejected", "irradiance_lines"),
            (["daq1", "daq2", "daq3"], load_daq_exports, "daq_rejected", "daq_lines"),
            (["dish_status"], load_dish_logs, "dish_status_rejected", "dish_log_lines")]
    with ThreadPoolExecutor(max_workers=len(plan)) as pool:
        results = [row for rows in pool.map(lambda p: run(*p), plan) for row in rows]
    return spark.createDataFrame(
        results, "target STRING, rows_written BIGINT, rows_rejected BIGINT, status STRING")


def replay_daily_loads(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Daily runs over the files that arrived each day (UTC), against the growing store.

    A reading is appended by the run of the earliest file holding a valid
    reading of its key, and that file's first such line is also the first in
    file order overall; so every run's appends are the new rows of one load
    over all files, tagged with the arrival date of their winning line.  They are
    appended to the ``pyro`` table that the other loads use, in one job (no loop over
    runs on the driver), so that repeating the runs appends nothing.
    """
    from pyspark.sql import Window

    store = store or work_folder(spark, "store")
    lines = _t(spark, folder, "irradiance_lines")
    stored = read_table(spark, folder, "irradiance_store")
    runs = lines.select(F.to_date(instant_to_utc_wall(F.col("modified_at"))).alias("run_date")).distinct()
    rows, _ = irradiance.irradiance_rows(lines)
    tagged = rows.withColumn("run_date", F.to_date(instant_to_utc_wall(F.col("modified_at"))))
    earlier = read_stored(spark, store, "pyro", dated=True)
    appended = _materialize(spark, new_rows(tagged, [stored, earlier]).select("device_id", "Time", "Data", "run_date"), "pyro-runs")
    base = stored.count() + (earlier.count() if earlier is not None else 0)
    append_table(appended.drop("run_date"), store, "pyro")
    per_run = appended.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_appended"))
    cumulative = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return (runs.join(per_run, "run_date", "left")
            .select("run_date", F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"))
            .withColumn("store_rows", F.lit(base) + F.sum("rows_appended").over(cumulative)))


def run_daily_load(spark: SparkSession, folder: str, store: str, run_date: dt.date) -> int:
    """One scheduled run: loads the pyranometer files that arrived on ``run_date`` (UTC).

    Appends to the ``pyro`` table of ``store`` against the given history plus
    everything appended before; returns the number of rows appended.  Running
    the same date again appends nothing.
    """
    lines = _t(spark, folder, "irradiance_lines").filter(
        F.to_date(instant_to_utc_wall(F.col("modified_at"))) == F.lit(run_date))
    history = [_t(spark, folder, "irradiance_store"), read_stored(spark, store, "pyro", dated=True)]
    rows, _ = feeds.load_irradiance_exports(lines, history)
    batch = _materialize(spark, rows, "pyro-run")
    n = batch.count()
    if n:
        append_table(batch, store, "pyro")
    return n


def write_clean_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes cleaned pyranometer readings as headed CSV files and reads them back."""
    rows, _ = feeds.load_irradiance_exports(_t(spark, folder, "irradiance_lines"), None)
    out = work_folder(spark, "clean-csv")
    write_clean_csv(rows, out)
    return read_clean_csv(spark, out)


def weather_export_range(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Stored weather readings inside the 48 h window a daily export for ``run_date`` covers.

    The window runs from 04:00 UTC of the day before to 04:00 UTC of the day
    after (half open), ignoring daylight saving time; reading wall clocks are
    converted to UTC with their site's zone.  Without a date, the latest UTC
    arrival date of the weather files is used.
    """
    lines = _t(spark, folder, "weather_lines")
    if run_date is None:
        run_date = lines.agg(F.max(F.to_date(instant_to_utc_wall(F.col("modified_at"))))).first()[0]
    rows, _ = feeds.load_weather_exports(lines, None)
    zones = feeds.site_zones(_t(spark, folder, "devices"), _t(spark, folder, "sites"))
    start = dt.datetime.combine(run_date - dt.timedelta(days=1), dt.time(4))
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(4))
    utc = local_to_utc_wall(F.col("Time"), F.col("time_zone"))
    return (rows.select("device_id", "Time").join(zones.select("device_id", "time_zone"), "device_id", "left")
            .filter((utc >= ntz_literal(start)) & (utc < ntz_literal(end)))
            .select("device_id", "Time"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by tests

ROUTE_DAQ_FILES_SQL = """
SELECT DISTINCT device_id, path, modified_at,
  CASE WHEN starts_with(regexp_extract(path, '[^/]*$'), 'DAQ1') THEN 'daq1'
       WHEN starts_with(regexp_extract(path, '[^/]*$'), 'DAQ 2') THEN 'daq2'
       WHEN starts_with(regexp_extract(path, '[^/]*$'), 'DAQ 3') THEN 'daq3' END AS daq_table
FROM daq_lines
"""

NEWEST_WEATHER_EXPORT_SQL = """
SELECT device_id, path, modified_at
FROM (SELECT DISTINCT device_id, path, modified_at FROM weather_lines
      WHERE contains(regexp_extract(path, '[^/]*$'), '_'))
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY modified_at DESC, path DESC) = 1
"""

LATEST_READING_PER_DEVICE_SQL = """
SELECT device_id, Time, Data FROM irradiance_store
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY Time DESC, Data DESC NULLS LAST) = 1
"""

DROP_INCOMPLETE_COLUMNS_SQL = """
WITH sizes AS (
  SELECT path, min(len(regexp_split_to_array(line, '[,;:]+'))) AS lo,
         max(len(regexp_split_to_array(line, '[,;:]+'))) AS hi
  FROM dish_log_lines GROUP BY path)
SELECT path, CAST(p AS INTEGER) AS position, p <= lo AS complete
FROM sizes, range(1, hi + 1) AS t(p)
"""

KEEP_NUMERIC_DISH_ROWS_SQL = r"""
WITH split AS (SELECT path, line_no, regexp_split_to_array(line, '[,;:]+') AS f FROM dish_log_lines)
SELECT path, line_no FROM split
WHERE len(f) >= 6
  AND regexp_full_match(trim(f[2], E' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  AND regexp_full_match(trim(f[3], E' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  AND regexp_full_match(trim(f[4], E' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  AND regexp_full_match(trim(f[5], E' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
  AND regexp_full_match(trim(f[6], E' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
"""

SPLIT_DISH_FIELDS_SQL = """
SELECT path, line_no, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS piece
FROM (SELECT path, line_no, regexp_split_to_array(line, '[,;:]+') AS f FROM dish_log_lines)
"""

SELECT_EXPORT_FILES_SQL = """
SELECT DISTINCT device_id, path, modified_at FROM engine_lines
WHERE contains(lower(regexp_extract(path, '[^/]*$')), '.tsv')
"""

READ_DISH_LOG_SQL = r"""
SELECT device_id, path, line_no, split_part(line, E'\t', 1) AS text FROM dish_log_lines
WHERE NOT regexp_full_match(split_part(line, E'\t', 1), '[ \t\n\x0B\f\r]*')
"""

PROJECT_FIELDS_SQL = r"""
SELECT path, line_no, f[1] AS Time_text, f[2] AS current_elevation_angle, f[3] AS current_azimuth_angle,
       f[5] AS sun_elevation_angle, f[6] AS sun_azimuth_angle
FROM (SELECT path, line_no, regexp_split_to_array(line, '[,;:]+') AS f FROM dish_log_lines
      WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*'))
"""

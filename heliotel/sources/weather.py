"""Weather-station exports: a BOM and 92 headers on line 1, an optional units row,
then one quoted-time reading every five minutes with '---' for missing cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import NUMBER_CORE, csv_fields, decode_line, is_blank, is_number
from heliotel.functions.times import parse_trimmed, time_key, trimmed_time
from heliotel.sources.landed import LINE_KEYS, cell_array, positions, rows_and_rejects, string_array

# Stored weather columns after Time, in table order.
WEATHER_COLUMNS = [
    "Barometric_pressure_Absolute", "Barometric_Pressure_Relative", "Indoor_temperature",
    "Indoor_humidity", "Outdoor_temperature", "Outdoor_humidity", "Dew_Point", "Heat_Index",
    "Wind_Chill", "Feels_Like", "Wind_Direction", "Wind_speed", "_10_min_AVG", "Wind_gust",
    "Rain_rate", "Hourly_rainfall", "Daily_rainfall", "UV_index", "Light_intensity",
    "CH1_temperature", "CH1_humidity", "CH1_Dew_Point", "CH1_Heat_Index", "CH2_temperature",
    "CH2_humidity", "CH2_Dew_Point", "CH2_Heat_Index", "CH3_temperature", "CH3_humidity",
    "CH3_Dew_Point", "CH3_Heat_Index", "CH4_temperature", "CH4_humidity", "CH4_Dew_Point",
    "CH4_Heat_Index", "CH5_temperature", "CH5_humidity", "CH5_Dew_Point", "CH5_Heat_Index",
    "CH6_temperature", "CH6_humidity", "CH6_Dew_Point", "CH6_Heat_Index", "CH7_temperature",
    "CH7_humidity", "CH7_Dew_Point", "CH7_Heat_Index", "Last_strike", "Lightning_distance",
    "Lightning_hourly_count", "Lightning_total_in_5_minutes", "Lightning_total_in_30_minutes",
    "Lightning_total_in_1_hour", "Lightning_total_in_1_day", "Water_Leakage_CH1",
    "Water_Leakage_CH2", "Water_Leakage_CH3", "Water_Leakage_CH4", "Water_Leakage_CH5",
    "Water_Leakage_CH6", "Water_Leakage_CH7", "CO_CH1", "CO_Sensor_battery_CH1", "PM2_5_CH1",
    "PM10_CH1", "PM_sensor_CH1_battery", "PM_sensor_CH1_connect", "PM_2_5_CH1_AQI",
    "PM_10_CH1_AQI", "PM2_5_CH2", "PM10_CH2", "PM_sensor_CH2_battery", "PM_sensor_CH2_connect",
    "PM_2_5_CH2_AQI", "PM_10_CH2_AQI", "PM2_5_CH3", "PM10_CH3", "PM_sensor_CH3_battery",
    "PM_sensor_CH3_connect", "PM_2_5_CH3_AQI", "PM_10_CH3_AQI", "PM2_5_CH4", "PM10_CH4",
    "PM_sensor_CH4_battery", "PM_sensor_CH4_connect", "PM_2_5_CH4_AQI", "PM_10_CH4_AQI", "HCHO",
    "HCHO_VOC_Sensor_battery", "CO", "CO_Sensor_Battery",
]
WEATHER_TABLE_COLUMNS = ["device_id", "Time"] + WEATHER_COLUMNS
# Raw station headers whose stored name does not follow the general rule.
SPECIAL_HEADERS = {"CO₂": "CO", "CO₂ Sensor Battery": "CO_Sensor_Battery",
                   "10 min AVG": "_10_min_AVG", "Time": "Time"}
# Cell text the stations write for a missing value.
MISSING_MARKER = "---"


def stored_weather_name(raw: Column) -> Column:
    """Stored column name of a raw station header.

    Special names first; otherwise parentheses are removed and each run of
    spaces, '.' or '+' becomes '_' ('PM2.5 CH1' gives 'PM2_5_CH1').
    """
    general = F.regexp_replace(F.regexp_replace(raw, r"[()]", ""), r"[ .+]+", "_")
    expr = None
    for key, value in SPECIAL_HEADERS.items():
        expr = (F.when(raw == key, F.lit(value)) if expr is None
                else expr.when(raw == key, F.lit(value)))
    return expr.otherwise(general)


def weather_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``raw_header`` (BOM removed) and ``header`` (stored names)."""
    return (lines.filter(F.col("line_no") == 1)
            .select("path", F.split(decode_line(F.col("line")), ",", -1).alias("raw_header"))
            .withColumn("header", F.transform("raw_header", stored_weather_name)))


def weather_records(lines: DataFrame) -> DataFrame:
    """Data lines with ``fields`` (unquoted CSV) joined to their file's headers.

    Line 2 is a units row, skipped, when its first cell is empty.
    """
    text = decode_line(F.col("line"))
    units_row = (F.col("line_no") == 2) & (F.get(csv_fields(text), 0) == F.lit(""))
    data = (lines.filter((F.col("line_no") > 1) & ~units_row)
            .withColumn("text", text).filter(~is_blank(F.col("text")))
            .select(*LINE_KEYS, csv_fields(F.col("text")).alias("fields")))
    return data.join(weather_headers(lines), "path")


def weather_fields_long(lines: DataFrame) -> DataFrame:
    """One row per data line and raw header name, with the unquoted field text."""
    rec = weather_records(lines)
    return (rec.select("device_id", "path", "line_no", "fields",
                       F.posexplode("raw_header").alias("pos", "header"))
            .select("device_id", "path", "line_no", "header",
                    F.get(F.col("fields"), F.col("pos")).alias("field")))


def weather_readings(lines: DataFrame, precision: str = "second") -> DataFrame:
    """Typed readings with reasons: '---' and empty cells are null, other text must be numeric.

    Validity is one pattern over all value cells; per-column reasons are worked
    out only for lines that fail.
    """
    names = ["Time"] + WEATHER_COLUMNS
    heads = weather_headers(lines).select("path", positions("header", names))
    text = decode_line(F.col("line"))
    units_row = (F.col("line_no") == 2) & (F.get(csv_fields(text), 0) == F.lit(""))
    data = (lines.filter((F.col("line_no") > 1) & ~units_row)
            .withColumn("text", text).filter(~is_blank(F.col("text")))
            .select(*LINE_KEYS, csv_fields(F.col("text")).alias("fields")))
    rec = data.join(heads, "path").select(*LINE_KEYS, cell_array(len(names)))
    # Trimming and parsing have their own projections, so that each is done once per line.
    rec = rec.withColumn("_trimmed", trimmed_time(F.get("_c", 0))).withColumn("_parsed", parse_trimmed(F.col("_trimmed")))

    cells = F.slice("_c", 2, len(WEATHER_COLUMNS))
    joined = F.array_join(cells, "\t", "")
    allowed = f"(?:{NUMBER_CORE}|{MISSING_MARKER}|)"
    values_ok = F.coalesce(joined.rlike(f"^{allowed}(?:\t{allowed})*$"), F.lit(False))
    parsed = F.col("_parsed")
    rec = rec.select(*LINE_KEYS, "_c", F.get("_c", 0).alias("time_text"), time_key(parsed, precision).alias("Time"),
                     cells.try_cast("array<double>").alias("_v"),
                     (parsed.isNotNull() & values_ok).alias("valid"))
    spec = F.arrays_zip(string_array(WEATHER_COLUMNS).alias("name"),
                        F.slice("_c", 2, len(WEATHER_COLUMNS)).alias("cell"))
    bad = F.filter(spec, lambda x: x["cell"].isNotNull() & (x["cell"] != "")
                   & (x["cell"] != MISSING_MARKER) & ~is_number(x["cell"]))
    detail = F.array_sort(F.concat(
        F.when(F.col("Time").isNull(), F.array(F.lit("Time:type"))).otherwise(F.array().cast("array<string>")),
        F.transform(bad, lambda x: F.concat(x["name"], F.lit(":type")))))
    reasons = F.when(F.col("valid"), F.array().cast("array<string>")).otherwise(detail)
    out = rec.select(*LINE_KEYS, "time_text", "Time", "_v", reasons.alias("reasons"), "valid")
    return out.selectExpr(*LINE_KEYS, "time_text", "Time", *[f"get(_v, {i}) AS `{n}`" for i, n in enumerate(WEATHER_COLUMNS)],
                          "reasons", "valid")


def weather_rows(lines: DataFrame, precision: str = "second") -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): first valid reading per (device_id, Time) in file order."""
    return rows_and_rejects(weather_readings(lines, precision), ["device_id", "Time"], WEATHER_TABLE_COLUMNS, "weather")

"""Heat-engine exports: 8 preamble lines, a tab-separated header on line 9, then readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import (INTEGER_CORE, NUMBER_CORE, all_cells_match, base_name,
                                     is_int32, is_number, none_missing, normalize_header)
from heliotel.functions.times import parse_day_first, time_key
from heliotel.sources.landed import (LINE_KEYS, cell_array, data_lines, header_of, positions,
                                     rows_and_rejects, string_array)

HEADER_LINE = 9

# Stored engine columns after Time, in table order, with their types.
ENGINE_COLUMNS = [
    ("Head_Temperature_Set_Point_C", "double"), ("Head_Control_Temperature_C", "double"),
    ("Head_Limit_Temperature_C", "double"), ("Coolant_Inlet_Temperature_C", "double"),
    ("Coolant_Outlet_Temperature_C", "double"), ("Back_End_Temperature_C", "double"),
    ("Ambient_Temperature_C", "double"), ("PCB_Temperature_C", "double"),
    ("Coolant_Flow_Rate_L_min", "double"), ("x_Axis_Vibration_Magnitude_g", "double"),
    ("y_Axis_Vibration_Magnitude_g", "double"), ("z_Axis_Vibration_Magnitude_g", "double"),
    ("Power_W", "double"), ("Voltage_V", "double"), ("Current_A", "double"),
    ("Frequency_Hz", "double"), ("Phase_Angle", "double"), ("Energy_Generated_kWh", "double"),
    ("Engine_Running", "int"), ("Engine_Demand", "int"), ("Heat_Source_Enabled", "int"),
    ("Heat_Source_Running", "int"), ("Automatic_Reset_Flag", "int"), ("User_Reset_Flag", "int"),
    ("Service_Reset_Flag", "int"), ("Integrity_Check_Signal", "int"), ("Control_State", "int"),
    ("Active_Error_Code", "int"), ("Automatic_Reset_Time_s", "double"),
    ("Fan_Set_Point_rpm", "double"), ("Fan_Speed_rpm", "double"), ("Fan_Drive", "double"),
    ("ECU_Software_ID", "string"), ("VI_Protection_Software_ID", "string"),
    ("Device_Operating_Time_h", "double"), ("Engine_Running_Time_h", "double"),
    ("Engine_Starts", "int"), ("Engine_Stops", "int"), ("Average_Site_Voltage_V", "double"),
    ("Average_Running_Voltage_V", "double"), ("External_Modulation_Signal", "double"),
    ("Heat_Input_Rate_s", "double"), ("Checksum_Fail_Count", "int"), ("Packet_Count", "int"),
    ("Comments", "string"),
]
ENGINE_TABLE_COLUMNS = ["device_id", "Time"] + [n for n, _ in ENGINE_COLUMNS]
# Longest software id the table accepts.
SOFTWARE_ID_LENGTH = 50


def split_tabs(text):
    return F.split(text, "\t", -1)


def engine_export_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in .tsv, in any case."""
    return lines.filter(F.lower(base_name(F.col("path"))).endswith(".tsv"))


def engine_records(lines: DataFrame) -> DataFrame:
    """Data lines after the header with ``fields``, ``raw_header`` and normalized ``header``."""
    headers = header_of(lines, HEADER_LINE, split_tabs)
    headers = headers.withColumn("header", F.transform("raw_header", normalize_header))
    data = data_lines(lines, HEADER_LINE).withColumn("fields", split_tabs(F.col("text")))
    return data.join(headers, "path")


def engine_fields_long(lines: DataFrame) -> DataFrame:
    """One row per data line and header name: the raw header and the field text."""
    rec = engine_records(lines)
    return (rec.select(*LINE_KEYS, "fields", F.posexplode("raw_header").alias("pos", "header"))
            .select("device_id", "path", "line_no", "header",
                    F.get(F.col("fields"), F.col("pos")).alias("field")))


def _problems(x):
    """Violated rules of one (name, kind, cell) entry, for lines that fail validation."""
    c, k, n = x["cell"], x["kind"], x["name"]
    present = c.isNotNull() & (c != "")
    missing = ~present & (n != "Comments")
    bad_type = present & (((k == "double") & ~is_number(c)) | ((k == "int") & ~is_int32(c))
                          | ((k == "time") & parse_day_first(c).isNull()))
    too_long = present & (k == "string") & (n != "Comments") & (F.length(c) > SOFTWARE_ID_LENGTH)
    return F.array(F.when(missing, F.concat(n, F.lit(":missing"))),
                   F.when(bad_type, F.concat(n, F.lit(":type"))),
                   F.when(too_long, F.concat(n, F.lit(":length"))))


def engine_readings(lines: DataFrame, precision: str = "second") -> DataFrame:
    """Typed readings with validity and reasons, one row per data line.

    Fields bind to the stored columns by normalized header name (positions are
    found once per file).  Rules: Time parses day-first; every column but
    Comments is present and non-empty; double columns are decimal numbers;
    integer columns are whole 32-bit numbers; software ids are at most 50
    characters.  Validity is one pattern per column group; the per-column
    reasons are worked out only for lines that fail.
    """
    names = ["Time"] + [n for n, _ in ENGINE_COLUMNS]
    kinds = ["time"] + [k for _, k in ENGINE_COLUMNS]
    headers = header_of(lines, HEADER_LINE, split_tabs)
    headers = (headers.withColumn("header", F.transform("raw_header", normalize_header))
               .select("path", positions("header", names)))
    data = data_lines(lines, HEADER_LINE).withColumn("fields", split_tabs(F.col("text")))
    # The time has its own projection, so that it is parsed once and not for each of its parts.
    rec = (data.join(headers, "path").select(*LINE_KEYS, cell_array(len(names)))
           .withColumn("_parsed", parse_day_first(F.get("_c", 0))))

    def c(i):
        return F.get(F.col("_c"), F.lit(i))

    idx = {n: i for i, n in enumerate(names)}
    dbl = [n for n, k in ENGINE_COLUMNS if k == "double"]
    ints = [n for n, k in ENGINE_COLUMNS if k == "int"]
    ids = [n for n, k in ENGINE_COLUMNS if k == "string" and n != "Comments"]
    dbl_cells = [c(idx[n]) for n in dbl]
    int_cells = [c(idx[n]) for n in ints]
    int_arr = F.array(*int_cells).try_cast("array<int>")
    time_text = c(0)
    parsed = F.col("_parsed")
    ids_ok = F.lit(True)
    for n in ids:
        ids_ok = ids_ok & F.coalesce((c(idx[n]) != "") & (F.length(c(idx[n])) <= SOFTWARE_ID_LENGTH), F.lit(False))
    valid = (parsed.isNotNull() & all_cells_match(dbl_cells, NUMBER_CORE)
             & all_cells_match(int_cells, INTEGER_CORE) & none_missing(int_arr) & ids_ok)
    rec = rec.select(*LINE_KEYS, "_c", time_text.alias("time_text"),
                     time_key(parsed, precision).alias("Time"), F.array(*dbl_cells).try_cast("array<double>").alias("_d"),
                     int_arr.alias("_i"), valid.alias("valid"))
    spec = F.arrays_zip(string_array(names).alias("name"), string_array(kinds).alias("kind"),
                        F.col("_c").alias("cell"))
    detail = F.array_sort(F.filter(F.flatten(F.transform(spec, _problems)), lambda r: r.isNotNull()))
    reasons = F.when(F.col("valid"), F.array().cast("array<string>")).otherwise(detail)
    values = []
    for name, kind in ENGINE_COLUMNS:
        if kind == "double":
            values.append(f"get(_d, {dbl.index(name)}) AS `{name}`")
        elif kind == "int":
            values.append(f"get(_i, {ints.index(name)}) AS `{name}`")
        else:
            values.append(f"CASE WHEN get(_c, {idx[name]}) <> '' THEN get(_c, {idx[name]}) END AS `{name}`")
    out = rec.select(*LINE_KEYS, "_c", "time_text", "Time", "_d", "_i", reasons.alias("reasons"), "valid")
    return out.selectExpr(*LINE_KEYS, "time_text", "Time", *values, "reasons", "valid")


def engine_rows(lines: DataFrame, precision: str = "second") -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of an engine load over the given lines, before the stored-key check.

    ``rows`` keeps, per (device_id, Time), the first valid reading in file order.
    """
    return rows_and_rejects(engine_readings(engine_export_lines(lines), precision), ["device_id", "Time"],
                            ENGINE_TABLE_COLUMNS, "engine")

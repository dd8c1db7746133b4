"""Queries without reference SQL, checked against plain-Python versions over the small tables."""

import datetime as dt
import json
import os
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from heliotel.plans import ingest, meters, tracker

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _stamp(text):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})", text.strip())
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def _file_order(r):
    return (r["modified_at"], r["path"], r["line_no"])


def test_load_dish_logs(spark, small):
    want = {}
    for r in sorted(table(small, "dish_log_lines"), key=_file_order):
        if not r["line"].strip():
            continue
        f = re.split(r"[,;:]+", r["line"])
        if len(f) < 6:
            continue
        t = _stamp(f[0])
        if t is None or not all(NUMBER.fullmatch(x.strip()) for x in f[1:6]):
            continue
        want.setdefault((r["device_id"], t), (float(f[1]), float(f[2]), float(f[4]), float(f[5])))
    got = {(r["device_id"], r["Time"]): (r["current_elevation_angle"], r["current_azimuth_angle"],
                                         r["sun_elevation_angle"], r["sun_azimuth_angle"])
           for r in ingest.load_dish_logs(spark, small).collect()}
    assert got == want


def _decode(b):
    return b.decode("utf-8", "ignore").replace("\ufffd", "").replace("\ufeff", "").removesuffix("\r")


def _irradiance_time(date, time):
    if date is None or time is None:
        return None
    for pat, order in ((r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})", (2, 0, 1)),
                       (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", (0, 1, 2))):
        m = re.fullmatch(pat, f"{date} {time}")
        if m:
            g = list(map(int, m.groups()))
            try:
                return dt.datetime(g[order[0]], g[order[1]], g[order[2]], g[3], g[4], g[5])
            except ValueError:
                return None
    return None


def test_new_irradiance_rows(spark, small):
    lines = table(small, "irradiance_lines")
    headers = {r["path"]: _decode(r["line"]).split(",") for r in lines if r["line_no"] == 1}
    want = {}
    for r in sorted(lines, key=_file_order):
        text = _decode(r["line"])
        if r["line_no"] <= 1 or not text.strip() or r["path"] not in headers:
            continue
        h, f = headers[r["path"]], text.split(",")

        def get(name):
            i = h.index(name) if name in h else None
            return f[i] if i is not None and i < len(f) else None

        t, data = _irradiance_time(get("Date"), get("Time")), get("Data")
        if t is None or (data not in (None, "") and not NUMBER.fullmatch(data)):
            continue
        want.setdefault((r["device_id"], t), float(data) if data not in (None, "") else None)
    stored = {(r["device_id"], r["Time"].replace(microsecond=0)) for r in table(small, "irradiance_store")}
    want = {k: v for k, v in want.items() if k not in stored}
    got = {(r["device_id"], r["Time"]): r["Data"] for r in ingest.new_irradiance_rows(spark, small).collect()}
    assert got == want


def test_encoder_positions(spark, small):
    rows = sorted(table(small, "encoder_counts"), key=lambda r: (r["device_id"], r["axis"], r["Time"], r["line_no"]))
    want, state = {}, {}
    for r in rows:
        key = (r["device_id"], r["axis"])
        prev, total, cal = state.get(key, (None, 0, None))
        pulses = 0 if prev is None else (r["counter"] if r["counter"] < prev else r["counter"] - prev)
        total += pulses * (1 if r["direction"] == 1 else -1 if r["direction"] == -1 else 0)
        c = r["calibration"]
        if c is not None and 0 <= c <= 360:
            cal = (c, total)
        want[(r["device_id"], r["line_no"])] = None if cal is None else (cal[0] + (total - cal[1]) / 792.22) % 360
        state[key] = (r["counter"], total, cal)
    got = {(r["device_id"], r["line_no"]): r["position"] for r in tracker.encoder_positions(spark, small).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) < 1e-6


def test_calibration_drift(spark):
    # Counts every two hours with restarts of the counter, turns and invalid calibrations, made up for the test.
    rows = [{"device_id": d, "axis": a, "Time": dt.datetime(2024, 1, 1) + dt.timedelta(hours=2 * i), "line_no": 100 * k + i,
             "counter": (i * 7919 * (k + 1)) % 30000, "direction": (1, 1, -1, 0, None)[(i + k) % 5],
             "calibration": {0: 350.0, 5: 400.0, 9: 10.5, 10: 0.0, 31: 360.0, 44: -1.0, 57: 181.25}.get(i - k)}
            for k, (d, a) in enumerate([("t", "azimuth"), ("t", "elevation"), ("u", "azimuth")]) for i in range(60)]
    counts = spark.createDataFrame(rows, "device_id STRING, axis STRING, Time TIMESTAMP_NTZ, line_no BIGINT, "
                                         "counter BIGINT, direction INT, calibration DOUBLE")
    want, state = {}, {}
    for r in rows:
        key = (r["device_id"], r["axis"])
        before, angle, pulses, since = state.get(key, (None, None, 0, None))
        step = 0 if before is None else (r["counter"] if r["counter"] < before else r["counter"] - before)
        pulses += step * {1: 1, -1: -1}.get(r["direction"], 0)
        c = r["calibration"]
        if c is not None and 0 <= c <= 360:
            if angle is not None:
                counted = (angle + pulses / 792.22) % 360
                want[(r["device_id"], r["line_no"])] = (counted, c - counted, (r["Time"] - since).total_seconds() / 3600)
            angle, pulses, since = c, 0, r["Time"]
        state[key] = (r["counter"], angle, pulses, since)
    got = {(r["device_id"], r["line_no"]): r for r in tracker.drifts(counts).collect()}
    assert want and got.keys() == want.keys()
    for k, (counted, drift, hours) in want.items():
        assert abs((got[k]["counted"] - counted + 180) % 360 - 180) < 1e-6 and abs(got[k]["hours"] - hours) < 1e-9
        assert -180 <= got[k]["drift"] < 180 and abs((got[k]["drift"] - drift + 180) % 360 - 180) < 1e-6


def test_command_state(spark, small):
    letters = {"t": "track", "s": "stow", "w": "wake", "m": "idle", "z": "idle",
               "a": "motor_test", "b": "motor_test", "c": "motor_test", "d": "motor_test", "e": "motor_test"}
    rows = sorted(table(small, "tracker_commands"), key=lambda r: (r["device_id"], r["Time"], r["line_no"]))
    want, state = {}, {}
    for r in rows:
        f = [x.strip() for x in r["command"].strip().split(",")]
        kind = {"0": "target", "1": "menu", "2": "azimuth_fix", "3": "elevation_fix", "4": "heartbeat"}.get(f[0], "debug")
        num = [x if NUMBER.fullmatch(x) else None for x in f[1:]]
        ok = ((kind == "target" and len(f) == 3 and None not in num)
              or (kind == "menu" and len(f) == 2 and f[1] in letters)
              or (kind in ("azimuth_fix", "elevation_fix") and len(f) == 2 and num[0] is not None)
              or (kind == "heartbeat" and len(f) == 2 and f[1] == "q"))
        if not ok:
            continue
        mode, target = state.get(r["device_id"], (None, (None, None)))
        if kind == "menu":
            mode = letters[f[1]]
        if kind == "target":
            target = (float(f[1]), float(f[2]))
        state[r["device_id"]] = (mode, target)
        want[(r["device_id"], r["line_no"])] = (kind, mode, *target)
    got = {(r["device_id"], r["line_no"]): (r["kind"], r["mode"], r["target_elevation"], r["target_azimuth"])
           for r in tracker.command_state(spark, small).collect()}
    assert got == want


def _records(folder):
    seen, out = set(), []
    for r in table(folder, "board_messages"):
        if (r["device_id"], r["line_no"]) in seen or r["message"] == "no_data":
            continue
        seen.add((r["device_id"], r["line_no"]))
        n = 0
        for piece in re.split(r"[\r\n]", r["message"]):
            if "gyro:" not in piece:
                continue
            f = piece.split("gyro:", 1)[1].split(",")
            if len(f) == 5 and all(NUMBER.fullmatch(x.strip()) for x in f):
                out.append((r["device_id"], r["Time"], r["line_no"], n, *map(float, f)))
                n += 1
    return out


def test_stalled_moves(spark, small):
    recs = sorted(_records(small), key=lambda x: (x[0], x[1], x[2], x[3]))
    want = set()
    for axis, (actual, target) in {"elevation": (4, 7), "azimuth": (5, 8)}.items():
        run, prev_dev = None, None
        for rec in recs + [None]:
            dev = rec[0] if rec else None
            err = None if rec is None or rec[target] == -999 else rec[target] - rec[actual]
            out = dev == prev_dev and err is not None and abs(err) > 0.1
            starts = dev != prev_dev and err is not None and abs(err) > 0.1
            if run and not out:
                if (run[2] - run[1]).total_seconds() >= 120:
                    want.add((run[0], axis, run[1], run[2], run[3], round(run[4], 9)))
                run = None
            if out and run:
                run = (run[0], run[1], rec[1], run[3] + 1, max(run[4], abs(err)))
            elif out or starts:
                run = (dev, rec[1], rec[1], 1, abs(err))
            prev_dev = dev
    got = {(r["device_id"], r["axis"], r["start_time"], r["end_time"], r["records"], round(r["max_abs_error"], 9))
           for r in tracker.stalled_moves(spark, small).collect()}
    assert got == want


def test_meter_counter_deltas(spark, small):
    zone = {d["device_id"]: s["time_zone"] for d in table(small, "devices") for s in table(small, "sites")
            if s["site_id"] == d["site_id"]}
    best = {}
    for r in table(small, "meter_responses"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        first = (doc.get("meter_readings") or [None])[0] if isinstance(doc, dict) else None
        if not first or first.get("value") is None or first.get("read_at") is None:
            continue
        local = dt.datetime.fromtimestamp(first["read_at"], ZoneInfo(zone[r["device_id"]])).replace(tzinfo=None)
        key = (r["device_id"], local)
        cand = ((r["fetched_at"], r["path"]), first["value"])
        if key not in best or cand[0] < best[key][0]:
            best[key] = cand
    want, prev = {}, {}
    for (dev, t), (_, v) in sorted(best.items()):
        want[(dev, t)] = (v, None if dev not in prev else v - prev[dev])
        prev[dev] = v
    got = {(r["device_id"], r["Time"]): (r["power_produced"], r["delta"])
           for r in meters.meter_counter_deltas(spark, small).collect()}
    assert got == want


def _normalize(name):
    s = re.sub(r"[-\s/]+", "_", name.strip()).strip("_")
    return re.sub(r"[^A-Za-z0-9_]", "", s).rstrip("_")


def _day_first(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})(\.\d{1,6})?", text or "")
    if not m:
        return None
    d, mo, y, h, mi, s, _ = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None


def test_load_engine_exports(spark, small):
    from heliotel.sources.engine import ENGINE_COLUMNS

    lines = [r for r in table(small, "engine_lines") if r["path"].lower().endswith(".tsv")]
    headers = {r["path"]: [_normalize(h) for h in _decode(r["line"]).split("\t")] for r in lines if r["line_no"] == 9}
    want = {}
    for r in sorted(lines, key=_file_order):
        text = _decode(r["line"])
        if r["line_no"] <= 9 or not text.strip() or r["path"] not in headers:
            continue
        h, f = headers[r["path"]], text.split("\t")
        cell = {n: (f[h.index(n)] if h.index(n) < len(f) else None) for n in set(h)}
        t = _day_first(cell.get("Time"))
        ok = t is not None
        values = {}
        for name, kind in ENGINE_COLUMNS:
            c = cell.get(name)
            if name == "Comments":
                values[name] = c or None
                continue
            if not c:
                ok = False
            elif kind == "double":
                ok &= bool(NUMBER.fullmatch(c))
            elif kind == "int":
                ok &= bool(re.fullmatch(r"[+-]?\d+", c)) and -2**31 <= int(c) < 2**31
            else:
                ok &= len(c) <= 50
            values[name] = c
        if ok:
            want.setdefault((r["device_id"], t), (values["Power_W"], values["Active_Error_Code"],
                                                  values["ECU_Software_ID"], values["Comments"]))
    got = {(r["device_id"], r["Time"]): (r["Power_W"], r["Active_Error_Code"], r["ECU_Software_ID"], r["Comments"])
           for r in ingest.load_engine_exports(spark, small).collect()}
    assert got.keys() == want.keys()
    for k, (p, e, s, c) in want.items():
        assert got[k] == (float(p), int(e), s, c)


def _month_first(text):
    t = (text or "").strip().strip('"').strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?", t)
    if m:
        g = list(map(int, m.groups()[:6]))
        return dt.datetime(*g)
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])", t)
    if m:
        mo, d, y, h, mi, s, ap = m.groups()
        if not 1 <= int(h) <= 12:
            return None
        return dt.datetime(int(y), int(mo), int(d), int(h) % 12 + (12 if ap.upper() == "PM" else 0), int(mi), int(s))
    return None


def test_load_daq_exports(spark, small):
    lines = table(small, "daq_lines")
    route = {"DAQ1": "daq1", "DAQ 2": "daq2", "DAQ 3": "daq3"}

    def table_of(path):
        base = path.rsplit("/", 1)[-1]
        return next((t for p, t in route.items() if base.startswith(p)), None)

    headers = {r["path"]: r["line"].removesuffix("\r").split(",") for r in lines if r["line_no"] == 7}
    want = {}
    for r in sorted(lines, key=_file_order):
        text = r["line"].replace("\ufeff", "").removesuffix("\r")
        t_name = table_of(r["path"])
        if t_name is None or r["line_no"] <= 7 or not text.strip() or r["path"] not in headers:
            continue
        f = text.split(",")
        t = _month_first(f[1] if len(f) > 1 else None)
        cells = [f[i] if i < len(f) else None for i in range(2, 10)]
        if t is None or any(c not in (None, "") and not NUMBER.fullmatch(c) for c in cells):
            continue
        names = [_normalize(h) for h in headers[r["path"]]][2:10]
        key = (t_name, r["device_id"], t)
        if key not in want:
            want[key] = {n: (float(c) if c not in (None, "") else None) for n, c in zip(names, cells)}
    got = {}
    for r in ingest.load_daq_exports(spark, small).collect():
        got.setdefault((r["daq_table"], r["device_id"], r["Time"]), {})[r["channel"]] = r["value"]
    assert got == want

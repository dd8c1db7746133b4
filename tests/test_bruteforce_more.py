"""More jobs checked against plain-Python versions and exact answers over the small tables."""

import datetime as dt
import json
import math
import os
import re
from zoneinfo import ZoneInfo

import pytest

from heliotel.plans import ingest, meters, tracker
from tests.test_bruteforce import NUMBER, _day_first, _decode, _month_first, _records, _stamp, table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


def test_decode_commands(spark, small):
    letters = set("tswmzabcde")
    want = {}
    for r in table(small, "tracker_commands"):
        f = [x.strip() for x in r["command"].strip().split(",")]
        kind = {"0": "target", "1": "menu", "2": "azimuth_fix", "3": "elevation_fix", "4": "heartbeat"}.get(f[0], "debug")
        num = [float(x) if NUMBER.fullmatch(x) else None for x in f[1:3]] + [None, None]
        letter = f[1] if kind in ("menu", "heartbeat") and len(f) > 1 and f[1] != "" else None
        v1 = num[0] if kind in ("target", "azimuth_fix", "elevation_fix") else None
        v2 = num[1] if kind == "target" else None
        valid = ((kind == "target" and len(f) == 3 and v1 is not None and v2 is not None)
                 or (kind == "menu" and len(f) == 2 and f[1] in letters)
                 or (kind in ("azimuth_fix", "elevation_fix") and len(f) == 2 and v1 is not None)
                 or (kind == "heartbeat" and len(f) == 2 and f[1] == "q"))
        want[(r["device_id"], r["line_no"])] = (kind, letter, v1, v2, valid)
    got = {(r["device_id"], r["line_no"]): (r["kind"], r["letter"], r["value1"], r["value2"], r["valid"])
           for r in tracker.decode_commands(spark, small).collect()}
    assert got == want


def test_board_telemetry_to_dish_status(spark, small, scratch):
    want = {}
    for rec in sorted(_records(small), key=lambda x: (x[0], x[2], x[3])):
        key = (rec[0], rec[1].replace(microsecond=0))
        want.setdefault(key, (rec[4], rec[5], rec[7], rec[8]))
    got = {(r["device_id"], r["Time"]): (r["current_elevation_angle"], r["current_azimuth_angle"],
                                         r["sun_elevation_angle"], r["sun_azimuth_angle"])
           for r in tracker.board_telemetry_to_dish_status(spark, small, scratch).collect()}
    assert got == want
    assert os.path.isdir(os.path.join(scratch, "dish_logs"))


def _first_reading(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    arr = doc.get("meter_readings") if isinstance(doc, dict) else None
    return True, (arr[0] if isinstance(arr, list) and arr else None)


def test_conform_meter_rows_and_local_times(spark, small):
    zone = {d["device_id"]: s["time_zone"] for d in table(small, "devices") for s in table(small, "sites")
            if s["site_id"] == d["site_id"]}
    want_conform, want_local = {}, {}
    for r in table(small, "meter_responses"):
        parses, first = _first_reading(r["body"])
        reasons = []
        if not parses:
            reasons = ["parse"]
        elif first is None:
            reasons = ["no_reading"]
        else:
            if not isinstance(first.get("value"), int) or isinstance(first.get("value"), bool):
                reasons.append("value")
            if not isinstance(first.get("read_at"), int) or isinstance(first.get("read_at"), bool):
                reasons.append("read_at")
        want_conform[r["path"]] = (not reasons, sorted(reasons), first["value"] if not reasons else None)
        if first is not None and first.get("read_at") is not None:
            utc = dt.datetime.fromtimestamp(first["read_at"], dt.timezone.utc)
            want_local[r["path"]] = utc.astimezone(ZoneInfo(zone[r["device_id"]])).replace(tzinfo=None)
    got = {r["path"]: (r["valid"], r["reasons"], r["power_produced"])
           for r in ingest.conform_meter_rows(spark, small).collect()}
    assert got == want_conform
    got_local = {r["path"]: r["local"] for r in meters.meter_epoch_to_local(spark, small).collect()}
    assert got_local == want_local


def test_time_parsing_jobs(spark, small):
    got = {(r["path"], r["line_no"]): r["Time"] for r in ingest.parse_day_first_times(spark, small).collect()}
    for r in table(small, "engine_lines"):
        if (r["path"], r["line_no"]) in got:
            text = _decode(r["line"]).split("\t")[0]
            want = _day_first(text)
            if want is not None and "." in text:
                frac = text.rsplit(".", 1)[1]
                want = want.replace(microsecond=int(frac.ljust(6, "0")))
            assert got[(r["path"], r["line_no"])] == want
    logs = {(r["path"], r["line_no"]): r["Time"] for r in ingest.parse_log_times(spark, small).collect()}
    for r in table(small, "dish_log_lines"):
        assert logs[(r["path"], r["line_no"])] == _stamp(re.split(r"[,;:]+", r["line"])[0])
    mixed = {(r["path"], r["line_no"]): (r["text"], r["Time"]) for r in ingest.parse_mixed_times(spark, small).collect()}
    months = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
              "October", "November", "December"]
    for text, t in mixed.values():
        m = re.fullmatch(r"(?:[A-Za-z]+, )?([A-Za-z]+) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}) ([AP]M)(?: [A-Za-z]+)?",
                         text.strip().strip('"').strip())
        if m:
            mo, d, y, h, mi, ap = m.groups()
            want = dt.datetime(int(y), months.index(mo) + 1, int(d), int(h) % 12 + (12 if ap == "PM" else 0), int(mi))
        else:
            want = _month_first(text)
            if want is not None and "." in text.strip():
                frac = text.strip().rsplit(".", 1)[1]
                want = want.replace(microsecond=int(frac.ljust(6, "0")))
        assert t == want, text

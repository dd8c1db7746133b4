import datetime as dt
import random

from heliotel.plans.history import reexport_plan

STEP, DAY = dt.timedelta(minutes=5), dt.timedelta(days=1)


def plain(times):
    """Picks exports one by one: the latest that covers the earliest slot still missing."""
    held = {t - dt.timedelta(minutes=t.minute % 5, seconds=t.second) for t in times}
    slot, missing = min(held), []
    while slot < max(held):
        missing += [slot] if slot not in held else []
        slot += STEP
    plan = []
    while missing:
        day = (missing[0] - dt.timedelta(hours=4)).date() + DAY
        end = dt.datetime.combine(day + DAY, dt.time(4))
        plan.append((day, sum(m < end for m in missing)))
        missing = [m for m in missing if m >= end]
    return plan


def test_plans_equal_a_choice_one_by_one(spark):
    """Invented stations whose readings have gaps of minutes up to days; one has no gap."""
    pick, stations = random.Random(4), {"whole": [dt.datetime(2024, 5, 1) + i * STEP for i in range(900)], "single": [dt.datetime(2024, 5, 1)]}
    for name in "abcdef":
        now, times = dt.datetime(2024, 2, 27, 3, 58, 7), []
        for _ in range(1500):
            now += STEP * pick.choice([1] * 300 + [2, 40, 288, 300, 900])
            times.append(now)
        stations[name] = times
    rows = [(d, t) for d, times in stations.items() for t in times]
    found = reexport_plan(spark.createDataFrame(rows + rows[:50], "device_id string, utc timestamp_ntz")).collect()
    want = [(d, day, n) for d, times in stations.items() for day, n in plain(times)]
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 12

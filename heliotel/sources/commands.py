"""Recorded tracker commands ``class,payload`` decoded into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import NUMBER_PATTERN, strip_ws

# Command classes by their first field.
KINDS = {"0": "target", "1": "menu", "2": "azimuth_fix", "3": "elevation_fix", "4": "heartbeat"}
# Menu letters the controller understands.
MENU_LETTERS = ["t", "s", "w", "m", "z", "a", "b", "c", "d", "e"]
HEARTBEAT = "4,q"


def _num(text):
    return F.when(F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False)), text.try_cast("double"))


def decode_commands(commands: DataFrame) -> DataFrame:
    """One row per command: kind, letter, value1, value2 and validity.

    Targets need two numeric payload fields (elevation, azimuth); menus one known
    letter; angle fixes one numeric field; heartbeats the letter q; anything else
    is debug text and never valid.  Invalid rows keep what parsed.
    """
    fields = F.split(strip_ws(F.col("command")), ",", -1)
    n = F.size(fields)
    first = strip_ws(F.get(fields, F.lit(0)))
    f1, f2 = strip_ws(F.get(fields, F.lit(1))), strip_ws(F.get(fields, F.lit(2)))
    kind = F.lit("debug")
    for key, name in reversed(list(KINDS.items())):
        kind = F.when(first == key, F.lit(name)).otherwise(kind)
    df = commands.withColumn("kind", kind)
    k = F.col("kind")
    letter = F.when(k.isin("menu", "heartbeat") & (f1 != ""), f1)
    value1 = F.when(k.isin("target", "azimuth_fix", "elevation_fix"), _num(f1))
    value2 = F.when(k == "target", _num(f2))
    valid = (F.when(k == "target", (n == 3) & value1.isNotNull() & value2.isNotNull())
             .when(k == "menu", (n == 2) & f1.isin(*MENU_LETTERS))
             .when(k.isin("azimuth_fix", "elevation_fix"), (n == 2) & value1.isNotNull())
             .when(k == "heartbeat", (n == 2) & (f1 == "q"))
             .otherwise(F.lit(False)))
    return df.select("device_id", "Time", "line_no", "kind", letter.alias("letter"),
                     value1.alias("value1"), value2.alias("value2"),
                     F.coalesce(valid, F.lit(False)).alias("valid"))


def heartbeats(commands: DataFrame) -> DataFrame:
    """Heartbeat commands: trimmed text exactly '4,q'."""
    return commands.filter(strip_ws(F.col("command")) == HEARTBEAT).select("device_id", "Time")

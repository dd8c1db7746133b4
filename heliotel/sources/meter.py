"""Landed production-meter responses: JSON documents holding a ``meter_readings`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.text import INTEGER_PATTERN

RESPONSE_SCHEMA = ("system_id BIGINT, meter_readings ARRAY<STRUCT<serial_num: STRING, "
                   "value: BIGINT, read_at: BIGINT>>")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per path: rows equal in path are copies of one listing."""
    return responses.dropDuplicates(["path"])


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with ``doc`` parsed by the declared schema and ``ok``.

    ``ok`` is false for bodies that are not JSON or have no ``meter_readings``.
    """
    doc = F.from_json(F.col("body"), RESPONSE_SCHEMA)
    parses = F.try_parse_json(F.col("body")).isNotNull()
    has_array = F.get_json_object(F.col("body"), "$.meter_readings").isNotNull()
    return (distinct_responses(responses)
            .select("path", "device_id", "fetched_at", F.when(parses, doc).alias("doc"),
                    (parses & has_array & doc["meter_readings"].isNotNull()).alias("ok")))


def all_readings(responses: DataFrame) -> DataFrame:
    """Every meter reading of every response, one row per element (see ``read_meter_json``)."""
    p = parsed_responses(responses)
    arr = F.when(F.col("ok"), F.col("doc.meter_readings"))
    return p.select("path", "device_id", "fetched_at", F.col("doc.system_id").alias("system_id"),
                    F.posexplode_outer(arr).alias("reading_no", "r"), "ok").select(
        "path", "device_id", "fetched_at", "system_id", F.col("reading_no").cast("int"),
        F.col("r.serial_num").alias("serial_num"), F.col("r.value").alias("value"),
        F.col("r.read_at").alias("read_at"), "ok")


def first_readings(responses: DataFrame) -> DataFrame:
    """First element of each distinct response's array: value and read_at, with checks.

    Adds ``parses``, ``has_reading``, ``value_ok`` and ``read_at_ok`` from the raw
    JSON text, so fractional or out-of-range numbers are told apart from nulls.
    """
    body = F.col("body")
    parses = F.try_parse_json(body).isNotNull()
    first = F.get_json_object(body, "$.meter_readings[0]")
    value_text = F.get_json_object(body, "$.meter_readings[0].value")
    read_at_text = F.get_json_object(body, "$.meter_readings[0].read_at")
    value_ok = F.coalesce(value_text.rlike(INTEGER_PATTERN) & value_text.try_cast("bigint").isNotNull(),
                          F.lit(False))
    read_at_ok = F.coalesce(read_at_text.rlike(INTEGER_PATTERN)
                            & read_at_text.try_cast("bigint").isNotNull(), F.lit(False))
    return distinct_responses(responses).select(
        "path", "device_id", "fetched_at", parses.alias("parses"),
        (parses & first.isNotNull()).alias("has_reading"),
        value_ok.alias("value_ok"), read_at_ok.alias("read_at_ok"),
        F.when(value_ok, value_text.try_cast("bigint")).alias("value"),
        F.when(read_at_ok, read_at_text.try_cast("bigint")).alias("read_at"))

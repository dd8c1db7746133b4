"""Link outages from heartbeats that arrive as a stream, in any order.

The greatest heartbeat time of all devices is the clock: it decides when a silence is reported, not which
heartbeats count.  The state lies in stored tables: the heartbeats, and for each device and day its first and last
one.  A micro-batch works out anew only the days that its heartbeats touch and those whose last heartbeat the
clock has now left behind, each in a group of its own, so a backlog of one device is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliotel.functions.times import seconds_between
from heliotel.operators.incremental import new_rows
from heliotel.plans.tracker import DEFAULT_TIMEOUT_S, device_timeouts
from heliotel.session import work_folder
from heliotel.sources.commands import heartbeats
from heliotel.sources.store import append_table, new_batch, publish, read_stored

COMMAND_SCHEMA = "device_id STRING, Time TIMESTAMP_NTZ, line_no BIGINT, command STRING"


def _frozen(df: DataFrame, purpose: str) -> DataFrame:
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def days_to_report(known: DataFrame | None, fresh: DataFrame, timeouts: DataFrame) -> tuple[DataFrame, object]:
    """The device days whose outages may have changed, with the heartbeat that follows each, and the clock.

    ``known`` and ``fresh`` hold the first and last heartbeat of device days, before and in this micro-batch.
    """
    earlier = None if known is None else known.agg(F.max("last")).first()[0]
    marked = fresh.withColumn("touched", F.lit(True))
    if known is not None:
        marked = marked.unionByName(known.withColumn("touched", F.lit(False)))
    after = Window.partitionBy("device_id").orderBy("day")
    days = _frozen(marked.groupBy("device_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("touched").alias("touched"))
                   .withColumns({"next": F.lead("first").over(after), "next_touched": F.lead("touched").over(after)})
                   .join(timeouts, "device_id", "left").withColumn("timeout_s", F.coalesce("timeout_s", F.lit(DEFAULT_TIMEOUT_S))), "heartbeat-days")
    clock = days.agg(F.max("last")).first()[0]
    passed = lambda time: F.coalesce(seconds_between(F.col("last"), F.lit(time).cast("timestamp_ntz")) > F.col("timeout_s"), F.lit(False))
    silent = F.col("next").isNull() & passed(clock) & ~passed(earlier)
    return days.where(F.col("touched") | F.coalesce("next_touched", F.lit(False)) | silent), clock


def stream_heartbeat_outages(spark: SparkSession, source: str, devices: DataFrame, sink: str,
                             checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Reports the outages of each tracker into ``sink`` once the clock has passed their start.

    A tracker that stays silent is reported while others go on.  If its next heartbeats were only late, the report is
    withdrawn when they arrive.  :func:`stored_outages` reads the outages as they stand.
    """
    reader = spark.readStream.schema(COMMAND_SCHEMA)
    commands = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)

    def run(batch: DataFrame, batch_id: int) -> None:
        s, own = batch.sparkSession, new_batch()
        beats = read_stored(s, sink, "heartbeats", dated=True)
        fresh = _frozen(new_rows(heartbeats(batch).distinct(), beats, precision="microsecond"), "heartbeats")
        if fresh.isEmpty():
            return
        fresh_days = fresh.groupBy("device_id", F.to_date("Time").alias("day")).agg(F.min("Time").alias("first"), F.max("Time").alias("last"))
        days, clock = days_to_report(read_stored(s, sink, "heartbeat_days"), fresh_days, device_timeouts(devices))
        days = _frozen(days.select("device_id", "day", "next", "timeout_s"), "days-to-report")

        every = fresh.withColumn("date", F.to_date("Time"))
        if beats is not None:
            dates = [r[0] for r in days.select("day").distinct().collect()]
            every = every.unionByName(beats.where(F.col("date").isin(dates)))
        next_beat = F.coalesce(F.lead("Time").over(Window.partitionBy("device_id", "day").orderBy("Time")), "next")
        silence = seconds_between(F.col("last_heartbeat"), F.coalesce("next_beat", F.lit(clock).cast("timestamp_ntz")))
        found = (every.withColumnRenamed("date", "day").join(days, ["device_id", "day"])
                 .select("device_id", "day", F.col("Time").alias("last_heartbeat"), "timeout_s", next_beat.alias("next_beat"))
                 .where(silence > F.col("timeout_s"))
                 .select("device_id", "day", "last_heartbeat", F.timestamp_add("SECOND", F.col("timeout_s"), F.col("last_heartbeat")).alias("outage_start")))
        # A day without outages is reported as well, as it may have had some before.
        reported = days.select("device_id", "day").join(found, ["device_id", "day"], "left").withColumn("report", F.lit(batch_id))
        append_table(reported, sink, "outages", own)
        append_table(fresh, sink, "heartbeats", own)
        append_table(fresh_days, sink, "heartbeat_days", own)
        publish(s, sink, own)

    return (commands.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stored_outages(spark: SparkSession, sink: str) -> DataFrame:
    """The outages by the latest report on each device and day: device_id, last_heartbeat and outage_start."""
    reports = read_stored(spark, sink, "outages")
    if reports is None:
        return spark.createDataFrame([], "device_id STRING, last_heartbeat TIMESTAMP_NTZ, outage_start TIMESTAMP_NTZ")
    latest = reports.groupBy("device_id", "day").agg(F.max("report").alias("report"))
    return reports.join(latest, ["device_id", "day", "report"]).where("last_heartbeat is not null").select(
        "device_id", "last_heartbeat", "outage_start")

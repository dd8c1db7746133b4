"""Dashboard measures and the engine fault model, built on the feed loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.functions.tracker import NO_TARGET
from heliotel.operators.sequences import day_chunk
from heliotel.plans import feeds
from heliotel.session import work_folder
from heliotel.sources import daq
from heliotel.sources.engine import ENGINE_COLUMNS
from heliotel.sources.tables import read_table

# Hours one pyranometer sample stands for (2-minute sampling).
SAMPLE_HOURS = 2.0 / 60.0
# Horizon of the fault prediction, in seconds.
FAULT_HORIZON_S = 3600
# Share of each engine's timeline (earliest first) used for training; the rest is held out.
TRAIN_SHARE = 0.8


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _measures(df: DataFrame, *measures: tuple[str, str, Column]) -> DataFrame:
    """Daily values per device of measures given as (name, unit, aggregate), in one pass over the feed."""
    daily = df.groupBy("device_id", F.to_date("Time").alias("day")).agg(
        *(value.cast("double").alias(name) for name, _, value in measures))
    rows = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"), F.lit(unit).alias("unit"))
                     for name, unit, _ in measures))
    return daily.select("device_id", "day", F.explode(rows).alias("m")).select(
        "m.measure", "device_id", "day", "m.value", "m.unit")


def dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Daily site measures in long form: (measure, device_id, day, value, unit).

    Engine energy and running hours, pyranometer insolation and peak, outdoor
    temperature extremes and rainfall, logger mean temperature, dish tracking
    error and meter production, each from the corresponding feed load.
    """
    engine, _ = feeds.load_engine_exports(_t(spark, folder, "engine_lines"))
    weather, _ = feeds.load_weather_exports(_t(spark, folder, "weather_lines"))
    pyro, _ = feeds.load_irradiance_exports(_t(spark, folder, "irradiance_lines"))
    daq_rows, _ = feeds.load_daq_exports(_t(spark, folder, "daq_lines"))
    dish, _ = feeds.load_dish_logs(_t(spark, folder, "dish_log_lines"))
    meter = feeds.counter_deltas(feeds.meter_readings(
        _t(spark, folder, "meter_responses"), _t(spark, folder, "devices"), _t(spark, folder, "sites")))
    off = lambda axis: F.abs(F.col(f"sun_{axis}_angle") - F.col(f"current_{axis}_angle"))
    parts = [
        _measures(engine,
                  ("engine_energy", "kWh", F.max("Energy_Generated_kWh") - F.min("Energy_Generated_kWh")),
                  ("engine_running_share", "ratio", F.avg((F.col("Engine_Running") == 1).cast("double"))),
                  ("engine_peak_power", "W", F.max("Power_W"))),
        _measures(pyro,
                  ("insolation", "Wh/m2", F.sum(F.greatest(F.col("Data"), F.lit(0.0)) * SAMPLE_HOURS)),
                  ("peak_irradiance", "W/m2", F.max("Data"))),
        _measures(weather,
                  ("outdoor_max", "F", F.max("Outdoor_temperature")),
                  ("outdoor_min", "F", F.min("Outdoor_temperature")),
                  ("rainfall", "in", F.max("Daily_rainfall"))),
        _measures(daq.daq_long(daq_rows), ("thermocouple_mean", "C", F.avg("value"))),
        _measures(dish.filter(F.col("sun_elevation_angle") != F.lit(NO_TARGET)),
                  ("tracking_error", "deg", F.avg(off("elevation") + off("azimuth")))),
        _measures(meter, ("meter_energy", "Wh", F.sum(F.when(F.col("delta") >= 0, F.col("delta"))))),
    ]
    return reduce(DataFrame.unionByName, parts)


def fault_labels(readings: DataFrame, horizon_s: int = FAULT_HORIZON_S) -> DataFrame:
    """Adds ``label``: 1 when a non-zero error code occurs within ``horizon_s`` after the reading.

    The next fault is looked up within the reading's day, and for the last faultless
    stretch of a day in a summary with one row for each engine and day.
    """
    rest = Window.partitionBy("device_id", "_day").orderBy("Time").rowsBetween(1, Window.unboundedFollowing)
    later = Window.partitionBy("device_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    fault = F.when(F.col("Active_Error_Code") != 0, F.col("Time"))
    df = readings.withColumn("_day", day_chunk("Time")).withColumn("_fault", fault)
    # Readings of one engine have different times, so the rows after this one are those of later times.
    df = df.withColumn("_next", F.min("_fault").over(rest))
    days = df.groupBy("device_id", "_day").agg(F.min("_fault").alias("_f")).select(
        "device_id", "_day", F.min("_f").over(later).alias("_later"))
    soon = F.coalesce("_next", "_later") <= F.timestamp_add("SECOND", F.lit(horizon_s), F.col("Time"))
    return (df.join(days, ["device_id", "_day"], "left")
            .withColumn("label", F.coalesce(soon.cast("double"), F.lit(0.0)))
            .drop("_day", "_fault", "_next", "_later"))


def engine_fault_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every stored engine reading with the probability of a fault within the next hour.

    A logistic regression on the numeric telemetry (standardized) is trained
    on the earliest 80% of each engine's readings and applied to all of them;
    ``split`` says which part a reading belonged to, so held-out accuracy can
    be measured.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows, _ = feeds.load_engine_exports(_t(spark, folder, "engine_lines"))
    features = [n for n, k in ENGINE_COLUMNS if k in ("double", "int") and n != "Active_Error_Code"]
    labelled = fault_labels(rows)
    cut = labelled.groupBy("device_id").agg(
        F.percentile_approx(F.unix_micros(F.col("Time").cast("timestamp")), TRAIN_SHARE, 10000).alias("_cut"))
    labelled = labelled.join(cut, "device_id").withColumn(
        "split", F.when(F.unix_micros(F.col("Time").cast("timestamp")) <= F.col("_cut"), "train")
        .otherwise("test")).drop("_cut")
    # Fitting passes over the rows many times, so they are parsed and labelled once.
    path = work_folder(spark, "fault-labels")
    labelled.select("device_id", "Time", "split", "label", *features).write.parquet(path)
    labelled = spark.read.parquet(path)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(labelled.filter(F.col("split") == "train"))
    scored = model.transform(labelled)
    return scored.select("device_id", "Time", "split", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("fault_probability"),
                         F.col("prediction").cast("int").alias("prediction"))

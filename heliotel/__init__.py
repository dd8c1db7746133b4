"""Spark jobs for loading and analysing solar-site sensor telemetry.

Landed instrument exports (one row per line of each landed file) are parsed,
cleaned and appended to time-series tables keyed by ``(device_id, Time)``;
tracker message logs are turned into pointing, outage and encoder analyses.
Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
expression built from Spark's own functions, so Catalyst plans the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

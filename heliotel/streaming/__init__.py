"""Structured Streaming versions of the loads and tracker analyses.

Every stream reads a landing folder of Parquet files (line tables, messages,
commands, counts or responses), runs with ``availableNow`` and keeps its
progress in a checkpoint, so a stopped job resumes where it left off.

* File feeds and board telemetry use ``foreachBatch``: each micro-batch runs the
  batch load against the stored table, which is the state; the anti-join makes
  a replayed micro-batch append nothing.  No watermark is used, so late files of
  any age are accepted.
* Commanded state, encoder angles and stalled runs put each micro-batch through the windows
  of the batch jobs and keep a small state row per device (and axis) between micro-batches.
* Link outages are reported by a clock over all devices and worked out by device and day
  from stored heartbeats, so late ones change what was reported instead of being lost.
* A watched drop folder loads raw files of all feeds, publishing each micro-batch in all tables at once.
"""
from heliotel.streaming.outages import stored_outages, stream_heartbeat_outages

__all__ = [
            "stream_heartbeat_outages",
           "stored_outages"]

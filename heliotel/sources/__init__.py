"""Readers of landed data and the table store (sources and sinks)."""

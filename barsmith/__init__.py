"""barsmith: market-data management as Spark DataFrame jobs.

Bars, ticks, trades, vendor payloads and platform telemetry are plain
DataFrames. Operators are functions from DataFrames to DataFrames, planned
by Catalyst; sources and sinks sit at the edges and take paths as
arguments. ``barsmith.plans`` holds the ready-made jobs that read a folder
of tables and run each operator with its documented defaults.
"""

__all__ = ["session", "schemas"]

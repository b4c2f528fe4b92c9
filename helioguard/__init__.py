"""Data-quality engine for solar-plant sensor telemetry on Apache Spark.

The package loads SCADA samples, deduplicates them, checks them against
declarative per-plant rules, grades failures by whether the sun is up,
applies operator waivers and exclusion periods, and produces coverage,
cadence, run-history and fleet-health tables.  Every job is a DataFrame
transform that handles all plants at once.
"""

DEFAULT_AS_OF = "2024-04-01 06:00:00"

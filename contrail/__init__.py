"""contrail: aircraft position reports on Spark.

Batch and Structured Streaming jobs that decode landed position messages, API
snapshots and flight CSV files, enrich each report with its departure and
arrival airports, classify the flight, and keep a current-state table with
one row per aircraft, plus the analytics a dashboard runs over them.
"""

__version__ = "0.1.0"

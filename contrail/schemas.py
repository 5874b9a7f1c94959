"""Schemas declared once: the flight report, the feeds and the serving table."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# The flight report: nested position plus 19 scalar fields, in report order.
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("position", POINT),
    ("hex", T.StringType()),
    ("reg_number", T.StringType()),
    ("flag", T.StringType()),
    ("alt", T.DoubleType()),
    ("dir", T.DoubleType()),
    ("speed", T.IntegerType()),
    ("v_speed", T.IntegerType()),
    ("flight_number", T.StringType()),
    ("flight_icao", T.StringType()),
    ("flight_iata", T.StringType()),
    ("dep_icao", T.StringType()),
    ("dep_iata", T.StringType()),
    ("arr_icao", T.StringType()),
    ("arr_iata", T.StringType()),
    ("airline_icao", T.StringType()),
    ("airline_iata", T.StringType()),
    ("aircraft_icao", T.StringType()),
    ("status", T.StringType()),
    ("updated", T.LongType()),
]
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in REPORT_FIELDS])

# API records and CSV lines carry the coordinates flat as lat / lng.
FLAT_RECORD_SCHEMA = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]
    + [T.StructField(n, t) for n, t in REPORT_FIELDS if n != "position"]
)

# Columns the enrichment adds to a report.
ENRICH_COLUMNS = ["type", "dep_pos", "arr_pos", "Departure", "Arrival"]

# Identity of one landed message: its place in the topic.
MESSAGE_ID_COLUMNS = ["partition_id", "msg_offset", "msg_ts"]

# The current-state table as stored and served, in column order.
SERVING_FIELDS: list[tuple[str, T.DataType]] = [
    ("reg_number", T.StringType()),
    ("position", POINT),
    ("hex", T.StringType()),
    ("flag", T.StringType()),
    ("alt", T.FloatType()),
    ("dir", T.FloatType()),
    ("speed", T.IntegerType()),
    ("v_speed", T.IntegerType()),
    ("flight_number", T.StringType()),
    ("flight_icao", T.StringType()),
    ("flight_iata", T.StringType()),
    ("dep_icao", T.StringType()),
    ("dep_iata", T.StringType()),
    ("arr_icao", T.StringType()),
    ("arr_iata", T.StringType()),
    ("airline_icao", T.StringType()),
    ("airline_iata", T.StringType()),
    ("aircraft_icao", T.StringType()),
    ("status", T.StringType()),
    ("type", T.StringType()),
    ("dep_pos", POINT),
    ("arr_pos", POINT),
    ("Departure", T.StringType()),
    ("Arrival", T.StringType()),
    ("updated", T.LongType()),
]
SERVING_COLUMNS = [name for name, _ in SERVING_FIELDS]
SERVING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SERVING_FIELDS])

# Flight CSV cells in header order; every cell arrives as text.
CSV_CELLS = [
    "hex", "reg_number", "flag", "lat", "lng", "alt", "dir", "speed",
    "flight_number", "flight_icao", "flight_iata", "dep_icao", "dep_iata",
    "arr_icao", "arr_iata", "airline_icao", "airline_iata", "aircraft_icao",
    "status",
]
# Numeric CSV cells in the order they are checked; the first failure is the reason.
CSV_DECIMAL_CELLS = ["lat", "lng", "alt", "dir"]
CSV_INTEGER_CELLS = ["speed"]

AIRPORT_COLUMNS = ["iata", "country_code", "Name", "lat", "lon", "row_no"]

FLIGHT_TYPES = ["Domestic", "International", "Unknown"]

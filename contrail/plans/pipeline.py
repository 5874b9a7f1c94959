"""The shared chains every job starts from: decode, enrich, conform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.enrich import enrich
from contrail.operators.latest import latest_per_key
from contrail.operators.serving import serving_conform
from contrail.schemas import SERVING_COLUMNS
from contrail.sources.airports import airport_dimension
from contrail.sources.flight_csv import csv_typed_rows
from contrail.sources.messages import decode_messages
from contrail.sources.snapshots import snapshot_records
from contrail.sources.tables import read_table

# Arrival order of landed messages: broker time, then topic position.
MESSAGE_ORDER = ["msg_ts", "partition_id", "msg_offset"]
# Arrival order of API records: poll time, poll, place in the reply.
SNAPSHOT_ORDER = ["fetched_at", "snapshot_id", "element_index"]
# Arrival order of CSV lines: file order.
CSV_ORDER = ["line_id"]


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_dimension(read_table(spark, data_dir, "airports"))


def dimension_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw airport list: at least as many rows as the dimension, counted from metadata."""
    return read_table(spark, data_dir, "airports")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "flight_messages", spread=True))


def enriched(spark: SparkSession, data_dir: str, on_missing: str = "zero") -> DataFrame:
    return enrich(decoded(spark, data_dir), dimension(spark, data_dir), on_missing, dimension_bound(spark, data_dir))


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_conform(enriched(spark, data_dir))


def snapshot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_records(read_table(spark, data_dir, "api_snapshots", spread=True))


def csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_typed_rows(read_table(spark, data_dir, "flight_csv"))


def current_state(rows: DataFrame, order: list[str]) -> DataFrame:
    """One serving row per ``reg_number``: the whole row last in ``order``."""
    return latest_per_key(rows, "reg_number", order, SERVING_COLUMNS)

"""Feed-quality jobs: duplicates, late messages, conflicts and null profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import clean_hex
from contrail.operators.joins import broadcast_if_small
from contrail.plans import pipeline as P
from contrail.schemas import CSV_CELLS, REPORT_COLUMNS
from contrail.sources.snapshots import snapshot_summary as _snapshot_summary
from contrail.sources.tables import read_table


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every decoded report field; NaN is a value, not a null.

    One pass with one partial aggregate per field, then the single result row
    is turned into one row per field.
    """
    decoded = P.decoded(spark, data_dir)
    counts = decoded.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REPORT_COLUMNS],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in REPORT_COLUMNS)
    return counts.select(
        F.expr(f"stack({len(REPORT_COLUMNS)}, {stack})").alias("column", "nulls"), F.col("_rows").alias("rows")
    ).select("column", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint"))


def landed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic positions stored more than once by the landing process."""
    msgs = read_table(spark, data_dir, "flight_messages")
    return (
        msgs.groupBy("partition_id", "msg_offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the producer delivered at two or more topic positions.

    Grouping is by a 256-bit digest of the payload rather than the payload
    itself, so the shuffle carries a fixed 32 bytes per message whatever the
    payload size; landed copies of one position are folded first.
    """
    msgs = read_table(spark, data_dir, "flight_messages").where(
        F.col("payload").isNotNull() & (F.octet_length("payload") > 0)
    )
    positions = msgs.select(
        F.sha2(F.col("payload"), 256).alias("_digest"), "msg_ts", "partition_id", "msg_offset"
    ).distinct()
    per_payload = positions.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("msg_ts", "partition_id", "msg_offset")).alias("_first"),
    )
    return per_payload.where(F.col("deliveries") >= 2).select(
        F.col("_first.partition_id").alias("partition_id"),
        F.col("_first.msg_offset").alias("msg_offset"),
        "deliveries",
    )


def hex_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-character transponder codes seen with two or more registrations."""
    decoded = P.decoded(spark, data_dir)
    pairs = (
        decoded.select(clean_hex("hex").alias("hex"), "reg_number")
        .where(F.col("hex").isNotNull() & F.col("reg_number").isNotNull())
        .distinct()
    )
    grouped = pairs.groupBy("hex").agg(F.sort_array(F.collect_list("reg_number")).alias("registrations"))
    return grouped.where(F.size("registrations") >= 2).select(
        "hex", F.size("registrations").cast("bigint").alias("n_registrations"), "registrations"
    )


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per API poll: status, usability, records and distinct aircraft."""
    return _snapshot_summary(read_table(spark, data_dir, "api_snapshots"))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived more than ten minutes after their report time."""
    decoded = P.decoded(spark, data_dir).where(F.col("updated").isNotNull())
    # Decimals hold any report time a producer may send, be it in seconds, microseconds or nonsense.
    micros_late = F.unix_micros("msg_ts").cast("decimal(20,0)") - F.col("updated").cast("decimal(20,0)") * F.lit(1_000_000)
    return decoded.where(micros_late > F.lit(600 * 1_000_000)).select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        "reg_number",
        "updated",
        F.floor(micros_late / F.lit(1_000_000)).try_cast("bigint").alias("lag_seconds"),
    )


def csv_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of flight CSV lines whose 19 cells are equal, null equal to null."""
    lines = read_table(spark, data_dir, "flight_csv")
    grouped = lines.groupBy(*CSV_CELLS).agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2).select("line_id", "copies")


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used in enriched reports that have no usable airport row.

    Each report contributes its departure and arrival code as two tagged rows;
    codes are resolved against the dimension with an anti-join on the
    broadcast dimension.
    """
    enriched = P.enriched(spark, data_dir)
    uses = enriched.select(
        F.explode(
            F.array(
                F.struct(F.col("dep_iata").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("arr_iata").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("u"),
        "reg_number",
    ).select("u.code", "u.dep", "u.arr", "reg_number").where(F.col("code").isNotNull())
    known = broadcast_if_small(
        P.dimension(spark, data_dir).select(F.col("iata").alias("code")), bound=P.dimension_bound(spark, data_dir)
    )
    unknown = uses.join(known, "code", "left_anti")
    return unknown.groupBy("code").agg(
        F.sum("dep").cast("bigint").alias("dep_reports"),
        F.sum("arr").cast("bigint").alias("arr_reports"),
        F.count_distinct("reg_number").alias("aircraft"),
    )


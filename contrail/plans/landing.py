"""Checking each topic partition for messages that were lost on landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.sequences import consecutive_pairs
from contrail.sources.tables import read_table

#: Offsets per window task, so that a busy partition is checked by many tasks.
OFFSETS_PER_BUCKET = 1_000_000


def landed_offsets(messages: DataFrame) -> DataFrame:
    """Each offset once, with the number of rows that hold it."""
    return messages.groupBy("topic", "partition_id", "msg_offset").agg(F.count(F.lit(1)).alias("rows"))


def audit(offsets: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct messages, missing offsets and surplus copies."""
    found = offsets.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("rows") - 1).alias("copies"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return found.select("topic", "partition_id", "first_offset", "last_offset", "messages", missing.alias("missing"), "copies")


def missing_ranges(offsets: DataFrame) -> DataFrame:
    """Each maximal run of missing offsets between a partition's first and last one."""
    bucket = F.floor(F.col("msg_offset") / OFFSETS_PER_BUCKET)
    keyed = offsets.select(F.struct("topic", "partition_id").alias("at"), bucket.alias("bucket"), "msg_offset")
    pairs = consecutive_pairs(keyed, "at", "bucket", ["msg_offset"], ["msg_offset"])
    return pairs.where(F.col("cur.msg_offset") - F.col("prev.msg_offset") > 1).select(
        "at.topic",
        "at.partition_id",
        (F.col("prev.msg_offset") + 1).alias("first_missing"),
        (F.col("cur.msg_offset") - 1).alias("last_missing"),
    )


def run_landing_audit(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Batch job: write ``audit`` and ``missing`` under ``out_dir``, the latter to fetch the offsets again."""
    out = {name: f"{out_dir}/{name}" for name in ("audit", "missing")}
    offsets = landed_offsets(read_table(spark, data_dir, "flight_messages"))
    audit(offsets).write.mode("overwrite").parquet(out["audit"])
    missing_ranges(offsets).write.mode("overwrite").parquet(out["missing"])
    return out

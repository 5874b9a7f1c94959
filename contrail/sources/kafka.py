"""Reading the report topic from Kafka.

Gives the landed-message columns (``partition_id``, ``msg_offset``,
``msg_ts``, ``topic``, ``payload``), so every message job runs unchanged on
the live topic. Needs the Spark Kafka connector on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_landed_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the landed-message columns."""
    return kafka_rows.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("topic"),
        F.col("value").alias("payload"),
    )


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream of landed-message rows."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return as_landed_messages(reader.load())

"""Approximate aggregates, as the dashboard's unique counts and percentiles show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import pipeline as P

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error is at most 1 / accuracy of n.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per airline over accepted reports."""
    rows = P.conformed(spark, data_dir).where(F.col("airline_iata").isNotNull())
    return rows.groupBy("airline_iata").agg(
        F.approx_count_distinct("reg_number", rsd=DISTINCT_RSD).cast("bigint").alias("aircraft")
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reported speed per flight type."""
    rows = P.enriched(spark, data_dir).where(F.col("speed").isNotNull())
    pct = F.percentile_approx("speed", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("type").agg(pct.alias("_p")).select(
        "type",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )

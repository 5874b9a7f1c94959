"""Traffic as a whole: aircraft that came close to each other, and how busy each part of the map is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.encounters import close_pairs
from contrail.operators.lineage import cut_lineage
from contrail.operators.tiles import tile_counts
from contrail.plans import pipeline as P

#: The usual separation: 5 nautical miles and 1000 feet, for reports at most a minute apart.
SEPARATION_KM, SEPARATION_M, SEPARATION_SECONDS = 9.26, 304.8, 60
#: The dashboard's deepest map level.
DEEPEST_ZOOM = 10


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of aircraft in flight that came closer to each other than the usual separation.

    Registrations that differ only in outer spaces are one aircraft. A report
    delivered again is compared once.
    """
    flying = P.conformed(spark, data_dir).where((F.col("status") == "en-route") & F.col("updated").isNotNull() & ~F.isnan("alt"))
    points = flying.select("reg_number", "updated", "position.lat", "position.lon", "alt").distinct()
    higher = F.abs(F.col("a.alt").cast("double") - F.col("b.alt").cast("double"))
    other = F.trim("a.reg_number") != F.trim("b.reg_number")
    pairs = close_pairs(
        cut_lineage(points), "reg_number", "updated", SEPARATION_KM, SEPARATION_SECONDS, other & (higher <= SEPARATION_M)
    )
    return pairs.select(
        F.col("a.reg_number").alias("reg_a"), F.col("a.updated").alias("updated_a"),
        F.col("b.reg_number").alias("reg_b"), F.col("b.updated").alias("updated_b"),
        "distance_km", higher.alias("alt_diff_m"),
    )


def traffic_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct aircraft per tile of the dashboard's map, for all its zoom levels."""
    points = P.conformed(spark, data_dir).select("reg_number", "position.lat", "position.lon")
    return tile_counts(points, "reg_number", DEEPEST_ZOOM).withColumnRenamed("keys", "aircraft")

"""Past traffic as the map plays it back: every aircraft's position at each tenth minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.lineage import cut_lineage
from contrail.operators.playback import regular_positions
from contrail.plans import pipeline as P

STEP_SECONDS, LONGEST_GAP_SECONDS = 600, 3600


def reported_positions(rows: DataFrame) -> DataFrame:
    """One position for each aircraft and report time: that of the report that arrived last."""
    timed = rows.where(F.col("updated").isNotNull())
    return timed.groupBy("reg_number", "updated").agg(F.max_by("position", F.struct(*P.MESSAGE_ORDER)).alias("position"))


def run_map_playback(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Batch job: write the positions of all landed traffic to ``out_path``, in order of time for the player."""
    # Cutting busy aircraft into buckets and finding the ranges of the output each read their input twice.
    points = cut_lineage(reported_positions(P.conformed(spark, data_dir)))
    found = regular_positions(points, "reg_number", "updated", STEP_SECONDS, LONGEST_GAP_SECONDS)
    frames = cut_lineage(found.select("reg_number", "at", "position.lat", "position.lon", "reported"))
    frames.repartitionByRange("at", "reg_number").sortWithinPartitions("at", "reg_number").write.mode("overwrite").parquet(out_path)
    return out_path

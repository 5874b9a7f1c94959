"""Per-aircraft movement: tracks, legs, transitions, jumps, activity, staleness.

Ordered per-aircraft work is cut into per-aircraft time buckets sized to the
aircraft's own report count, so a busy aircraft is spread over many tasks
(see ``contrail.operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import haversine_km, same_values
from contrail.operators.lineage import cut_lineage
from contrail.operators.sequences import consecutive_pairs, runs, with_time_buckets
from contrail.plans import pipeline as P
from contrail.plans.state import messages_to_state
from contrail.schemas import REPORT_COLUMNS

HOUR = 3600
# Order of reports by report time, arrival breaking ties.
REPORT_TIME_ORDER = ["updated", *P.MESSAGE_ORDER]
# Ground speed no aircraft reaches; faster implied movement is a bad position.
MAX_PLAUSIBLE_KMH = 1500.0


def _reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports that carry a report time."""
    return P.conformed(spark, data_dir).where(F.col("updated").isNotNull())


def _timed(spark: SparkSession, data_dir: str, values: list[str]) -> DataFrame:
    """Accepted reports that carry a report time, with ``values`` and their per-aircraft time bucket.

    The few columns are stored, because cutting busy aircraft reads them twice and decoding costs most.
    """
    rows = cut_lineage(_reported(spark, data_dir).select("reg_number", *REPORT_TIME_ORDER, *values))
    return with_time_buckets(rows, "reg_number", "updated")


def _distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (updated, lat, lon) per aircraft."""
    return (
        _reported(spark, data_dir)
        .select("reg_number", "updated", F.col("position.lat").alias("lat"), F.col("position.lon").alias("lon"))
        .distinct()
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (updated, lat, lon) per aircraft, with their per-aircraft time bucket."""
    return with_time_buckets(cut_lineage(_distinct_points(spark, data_dir)), "reg_number", "updated")


def aircraft_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's distinct positions, ordered by report time, then lat, then lon.

    Positions are de-duplicated before grouping, so repeats never reach the
    per-aircraft array.
    """
    pts = _distinct_points(spark, data_dir)
    grouped = pts.groupBy("reg_number").agg(
        F.array_sort(F.collect_list(F.struct("updated", "lat", "lon"))).alias("points")
    )
    return grouped.select("reg_number", F.size("points").cast("bigint").alias("n_points"), "points")


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs: maximal runs of reports with the same flight number and route."""
    leg = ["flight_iata", "dep_iata", "arr_iata"]
    legs = runs(
        _timed(spark, data_dir, leg),
        key="reg_number",
        bucket="_bucket",
        order=REPORT_TIME_ORDER,
        run_values=leg,
        min_max=["updated"],
    )
    return legs.select(
        "reg_number",
        F.col("run_no").alias("leg_no"),
        "flight_iata",
        "dep_iata",
        "arr_iata",
        F.col("min_updated").alias("first_updated"),
        F.col("max_updated").alias("last_updated"),
        "reports",
    )


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs starting per departure airport and hour, with distinct aircraft."""
    legs = flight_legs(spark, data_dir).where(F.col("dep_iata").isNotNull())
    return legs.groupBy(
        "dep_iata", (F.floor(F.col("first_updated") / HOUR) * HOUR).cast("bigint").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("legs"), F.count_distinct("reg_number").alias("aircraft"))


def hourly_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft and reports per hour of report time."""
    timed = _reported(spark, data_dir)
    return timed.groupBy((F.floor(F.col("updated") / HOUR) * HOUR).cast("bigint").alias("hour_start")).agg(
        F.count_distinct("reg_number").alias("aircraft"), F.count(F.lit(1)).alias("reports")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive reports of an aircraft."""
    pairs = consecutive_pairs(_timed(spark, data_dir, ["status"]), "reg_number", "_bucket", REPORT_TIME_ORDER, ["status"])
    changed = pairs.select(F.col("prev.status").alias("from_status"), F.col("cur.status").alias("to_status")).where(
        F.col("from_status").isNotNull() & F.col("to_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    )
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive positions of an aircraft implying more than 1500 km/h over the ground."""
    pairs = consecutive_pairs(
        _points(spark, data_dir), "reg_number", "_bucket", ["updated", "lat", "lon"], ["updated", "lat", "lon"]
    ).where(F.col("cur.updated") > F.col("prev.updated"))
    dist = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("cur.lat"), F.col("cur.lon"))
    out = pairs.select(
        "reg_number",
        F.col("prev.updated").alias("from_updated"),
        F.col("cur.updated").alias("to_updated"),
        dist.alias("distance_km"),
    ).withColumn("implied_kmh", F.col("distance_km") / ((F.col("to_updated") - F.col("from_updated")) / F.lit(3600.0)))
    return out.where(F.col("implied_kmh") > MAX_PLAUSIBLE_KMH)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """API records that are an aircraft's first or differ from its previous record."""
    recs = P.snapshot_reports(spark, data_dir).where(F.col("reg_number").isNotNull())
    recs = cut_lineage(recs.withColumn("_fetched", F.unix_micros("fetched_at")))
    values = ["snapshot_id", "element_index", *REPORT_COLUMNS]
    pairs = consecutive_pairs(
        with_time_buckets(recs, "reg_number", "_fetched"), "reg_number", "_bucket", P.SNAPSHOT_ORDER, values
    )
    repeats = pairs.where(
        same_values([F.col(f"prev.{c}") for c in REPORT_COLUMNS], [F.col(f"cur.{c}") for c in REPORT_COLUMNS])
    ).select(F.col("cur.snapshot_id").alias("snapshot_id"), F.col("cur.element_index").alias("element_index"))
    return recs.join(repeats, ["snapshot_id", "element_index"], "left_anti").select(
        "snapshot_id", "element_index", "reg_number", "updated"
    )


def stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft whose last report is over an hour older than the newest one in the state."""
    state = cut_lineage(messages_to_state(spark, data_dir).select("reg_number", "updated"))
    newest = state.select(F.max("updated")).scalar()
    return state.where(F.col("updated").isNull() | (F.col("updated") < newest - HOUR)).select(
        "reg_number", "updated", (newest - F.col("updated")).cast("bigint").alias("age_seconds")
    )


def route_leg_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure-arrival route: legs flown and their duration in seconds (mean, median, 90th percentile).

    A leg's duration runs from its first to its last report. Percentiles come
    from a bounded-memory sketch, so a busy route costs no more than a quiet one.
    """
    legs = flight_legs(spark, data_dir).where(F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull())
    duration = (F.col("last_updated") - F.col("first_updated")).alias("duration")
    pct = F.percentile_approx("duration", [0.5, 0.9], 10_000)
    return (
        legs.select("dep_iata", "arr_iata", duration)
        .groupBy("dep_iata", "arr_iata")
        .agg(F.count(F.lit(1)).alias("legs"), F.avg("duration").alias("mean_seconds"), pct.alias("_p"))
        .select(
            "dep_iata", "arr_iata", "legs", "mean_seconds",
            F.col("_p")[0].alias("median_seconds"), F.col("_p")[1].alias("p90_seconds"),
        )
    )

"""Distances between aircraft and airports, for maps and arrival boards.

All distances are great-circle (haversine) on a sphere of radius
6371.0088 km. Proximity questions use the exact 3-D grid search in
``contrail.operators.geo`` rather than pairing every aircraft with every airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import haversine_km
from contrail.operators.geo import nearest, pairs_within
from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut_lineage
from contrail.operators.sequences import runs, with_time_buckets
from contrail.plans import pipeline as P
from contrail.sources.tables import read_table

# Radius of the "aircraft near an airport" map layer.
NEAR_AIRPORT_KM = 50.0
# Inbound aircraft shown per airport on an arrivals board.
ARRIVALS_SHOWN = 10


def _aircraft_points(spark: SparkSession, data_dir: str) -> DataFrame:
    state = read_table(spark, data_dir, "flight_state")
    return state.select("reg_number", F.col("position.lat").alias("lat"), F.col("position.lon").alias("lon"))


def _airport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dimension(spark, data_dir).select("iata", "lat", "lon")


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current aircraft, the nearest listed airport and its distance."""
    return nearest(_aircraft_points(spark, data_dir), "reg_number", _airport_points(spark, data_dir), "iata", start_km=300.0)


def aircraft_near_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (airport, aircraft) pair within 50 km."""
    pairs = pairs_within(
        _aircraft_points(spark, data_dir), _airport_points(spark, data_dir), NEAR_AIRPORT_KM,
        right_bound=P.dimension_bound(spark, data_dir),
    )
    return pairs.select("iata", "reg_number", "distance_km")


def _arrival_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    state = read_table(spark, data_dir, "flight_state")
    dim = broadcast_if_small(
        _airport_points(spark, data_dir).select(F.col("iata").alias("arr_iata"), F.col("lat").alias("_alat"), F.col("lon").alias("_alon")),
        bound=P.dimension_bound(spark, data_dir),
    )
    joined = state.select("reg_number", "arr_iata", "position").join(dim, "arr_iata")
    dist = haversine_km(F.col("position.lat"), F.col("position.lon"), F.col("_alat"), F.col("_alon"))
    return joined.select("reg_number", "arr_iata", dist.alias("distance_km"))


def distance_to_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining great-circle distance from each current aircraft to its arrival airport."""
    return _arrival_distances(spark, data_dir)


def arrivals_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival airport, the ten nearest inbound aircraft; ties by registration.

    The rank filter becomes a window group limit that Spark applies on each
    task before the shuffle, so a hub with many inbound aircraft sends only
    ten rows per task.
    """
    d = _arrival_distances(spark, data_dir)
    w = Window.partitionBy("arr_iata").orderBy("distance_km", "reg_number")
    return d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= ARRIVALS_SHOWN).select(
        "arr_iata", "reg_number", "rank", "distance_km"
    )


def route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle length and report count of every route between two listed airports."""
    routes = P.enriched(spark, data_dir).groupBy("dep_iata", "arr_iata").agg(F.count(F.lit(1)).alias("reports"))
    pts = broadcast_if_small(_airport_points(spark, data_dir), bound=P.dimension_bound(spark, data_dir))
    dep = pts.select(F.col("iata").alias("dep_iata"), F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"))
    arr = pts.select(F.col("iata").alias("arr_iata"), F.col("lat").alias("_alat"), F.col("lon").alias("_alon"))
    joined = routes.join(dep, "dep_iata").join(arr, "arr_iata")
    return joined.select(
        "dep_iata",
        "arr_iata",
        haversine_km(F.col("_dlat"), F.col("_dlon"), F.col("_alat"), F.col("_alon")).alias("distance_km"),
        "reports",
    )


def airport_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of aircraft at airports: runs of consecutive reports within 50 km of the same airport.

    Each accepted report with a report time is tagged with its nearest listed
    airport within 50 km (none when farther), by the exact grid join. A visit
    is a maximal run of an aircraft's consecutive reports, in report-time
    order, tagged with the same airport; it gives the first and last report
    time and the dwell in seconds between them.
    """
    reports = P.conformed(spark, data_dir).where(F.col("updated").isNotNull())
    ids = ["partition_id", "msg_offset", "msg_ts"]
    points = reports.select(
        *ids, "reg_number", "updated", F.col("position.lat").alias("lat"), F.col("position.lon").alias("lon")
    ).distinct()
    points = cut_lineage(points)
    near = pairs_within(
        _airport_points(spark, data_dir), points.select(*ids, "lat", "lon"), NEAR_AIRPORT_KM,
        left_bound=P.dimension_bound(spark, data_dir),
    )
    closest = near.groupBy(*ids).agg(F.min(F.struct("distance_km", "iata")).getField("iata").alias("near_iata"))
    tagged = cut_lineage(points.join(closest, ids, "left"))
    visits = runs(
        with_time_buckets(tagged, "reg_number", "updated"),
        key="reg_number",
        bucket="_bucket",
        order=["updated", "msg_ts", "partition_id", "msg_offset"],
        run_values=["near_iata"],
        min_max=["updated"],
    ).where(F.col("near_iata").isNotNull())
    return visits.select(
        "reg_number",
        F.col("near_iata").alias("iata"),
        F.col("min_updated").alias("arrived"),
        F.col("max_updated").alias("left"),
        (F.col("max_updated") - F.col("min_updated")).alias("dwell_seconds"),
        F.col("reports"),
    )

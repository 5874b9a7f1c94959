"""Dashboard questions over the current-state table: search, facets, metrics, maps.

Every query reads the state table at ``<data_dir>/flight_state.parquet``; the
ones that need airport names or countries join the broadcast dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.plans import pipeline as P
from contrail.schemas import SERVING_COLUMNS
from contrail.sources.tables import read_table

# Keyword fields the dashboard offers as facets, in display order.
FACET_FIELDS = ["type", "status", "airline_iata", "aircraft_icao", "dep_iata", "arr_iata"]


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_state")


def search(state: DataFrame, terms: dict[str, list[str]], ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows matching every exact keyword term and every inclusive numeric range.

    A null or NaN value fails its test.
    """
    cond: Column = F.lit(True)
    for field, values in terms.items():
        cond = cond & F.coalesce(F.col(field).isin(values), F.lit(False))
    for field, (lo, hi) in ranges.items():
        c = F.col(field)
        ok = c.isNotNull() & ~F.isnan(c.cast("double")) & c.between(lo, hi)
        cond = cond & F.coalesce(ok, F.lit(False))
    return state.where(cond)


def state_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """International flights en route or landed, cruising at 9,000-12,000 m and 700-950 km/h."""
    return search(
        _state(spark, data_dir),
        terms={"type": ["International"], "status": ["en-route", "landed"]},
        ranges={"alt": (9000, 12000), "speed": (700, 950)},
    ).select(*SERVING_COLUMNS)


def facet_counts(spark: SparkSession, data_dir: str, fields: list[str] = FACET_FIELDS, k: int = 10) -> DataFrame:
    """Top ``k`` values per keyword field by aircraft count; ties by value.

    All fields are counted in one pass: each row is unpivoted into one
    (field, value) pair per field, and the top-k is a window limit that
    Spark applies before and after the shuffle.
    """
    state = _state(spark, data_dir)
    pairs = state.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])).alias("p")
    ).select("p.field", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("aircraft"))
    w = Window.partitionBy("field").orderBy(F.col("aircraft").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean of altitude (NaN left out) and speed, per flight type."""
    state = _state(spark, data_dir)
    alt = F.when(~F.isnan("alt"), F.col("alt").cast("double"))
    return state.groupBy("type").agg(
        F.count(alt).alias("alt_count"),
        F.min(alt).alias("alt_min"),
        F.max(alt).alias("alt_max"),
        F.avg(alt).alias("alt_mean"),
        F.count("speed").alias("speed_count"),
        F.min("speed").alias("speed_min"),
        F.max("speed").alias("speed_max"),
        F.avg("speed").alias("speed_mean"),
    )


def grid_counts(state: DataFrame, point: str, south: float, north: float, west: float, east: float, cell: float) -> DataFrame:
    """Aircraft per ``cell``-degree grid cell inside a box; edges inclusive.

    West greater than east means the box crosses the antimeridian.
    """
    lat, lon = F.col(f"{point}.lat"), F.col(f"{point}.lon")
    in_lon = lon.between(west, east) if west <= east else (lon >= west) | (lon <= east)
    inside = state.where(lat.between(south, north) & in_lon)
    return inside.groupBy(
        F.floor(lat / cell).cast("bigint").alias("cell_lat"), F.floor(lon / cell).cast("bigint").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("aircraft"))


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft per 2-degree cell in a box across the antimeridian (lat -50..50, lon 150..-150)."""
    return grid_counts(_state(spark, data_dir), "position", -50, 50, 150, -150, 2.0)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current aircraft per departure-arrival route and flight type."""
    state = _state(spark, data_dir).where(F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull())
    return state.groupBy("dep_iata", "arr_iata", "type").agg(F.count(F.lit(1)).alias("aircraft"))


def _type_counts() -> list[Column]:
    return [
        F.count_if(F.col("type") == "Domestic").alias("domestic"),
        F.count_if(F.col("type") == "International").alias("international"),
        F.count_if(F.col("type") == "Unknown").alias("unknown"),
    ]


def airline_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline, current aircraft on domestic, international and unknown flights."""
    return _state(spark, data_dir).where(F.col("airline_iata").isNotNull()).groupBy("airline_iata").agg(*_type_counts())


def airport_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport code in the state, aircraft departing and arriving, with name and country."""
    state = _state(spark, data_dir)
    roles = state.select(
        F.explode(
            F.array(
                F.struct(F.col("dep_iata").alias("iata"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("arr_iata").alias("iata"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("r")
    ).select("r.*").where(F.col("iata").isNotNull())
    counts = roles.groupBy("iata").agg(
        F.sum("d").cast("bigint").alias("departing"), F.sum("a").cast("bigint").alias("arriving")
    )
    dim = broadcast_if_small(
        P.dimension(spark, data_dir).select("iata", "Name", "country_code"), bound=P.dimension_bound(spark, data_dir)
    )
    return counts.join(dim, "iata", "left").select("iata", "Name", "country_code", "departing", "arriving")


def country_flight_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure country, current flights by type."""
    state = _state(spark, data_dir)
    dim = broadcast_if_small(
        P.dimension(spark, data_dir).select(F.col("iata").alias("dep_iata"), "country_code"),
        bound=P.dimension_bound(spark, data_dir),
    )
    joined = state.join(dim, "dep_iata", "inner").where(
        F.col("country_code").isNotNull() & (F.col("country_code") != "")
    )
    return joined.groupBy("country_code").agg(*_type_counts())


def airline_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: aircraft, aircraft types, aircraft en route and their mean altitude."""
    state = _state(spark, data_dir).where(F.col("airline_iata").isNotNull())
    alt = F.when(~F.isnan("alt"), F.col("alt").cast("double"))
    return state.groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_distinct("aircraft_icao").alias("types"),
        F.count_if(F.col("status") == "en-route").alias("en_route"),
        F.avg(alt).alias("mean_alt"),
    )

"""The route network: reachability, connected networks and busiest routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components, shortest_hops
from contrail.operators.lineage import cut_lineage
from contrail.operators.serving import serving_conform
from contrail.plans import pipeline as P

# Busiest routes listed in the top-routes report.
TOP_ROUTES = 20


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports whose two airports are both listed and differ.

    Strict enrichment keeps exactly the reports with both airports listed and
    gives them the same values as the lenient one, so the serving checks
    accept the same rows.
    """
    rows = serving_conform(P.enriched(spark, data_dir, on_missing="drop"))
    return rows.select("dep_iata", "arr_iata").where(F.col("dep_iata") != F.col("arr_iata"))


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed routes (``src`` -> ``dst``) flown between listed airports."""
    return _routed(spark, data_dir).select(F.col("dep_iata").alias("src"), F.col("arr_iata").alias("dst")).distinct()


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from the busiest departure airport to every airport reachable from it."""
    routes = cut_lineage(_routed(spark, data_dir).groupBy("dep_iata", "arr_iata").agg(F.count(F.lit(1)).alias("reports")))
    counts = routes.groupBy("dep_iata").agg(F.sum("reports").alias("n"))
    source = counts.orderBy(F.col("n").desc(), F.col("dep_iata")).limit(1).select(F.col("dep_iata").alias("node"))
    hops = shortest_hops(routes.select(F.col("dep_iata").alias("src"), F.col("arr_iata").alias("dst")), source)
    return hops.select(F.col("node").alias("iata"), F.col("hops").cast("int").alias("hops"))


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into connected networks, labelled by their smallest code."""
    comps = connected_components(route_edges(spark, data_dir))
    return comps.select(F.col("node").alias("iata"), F.col("label").alias("component"))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest departure-arrival routes by report count.

    Counting is a partially aggregated group-by, so counts are exact at no
    extra cost; the top-k is taken without a global sort.
    """
    routes = P.enriched(spark, data_dir).where(F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull())
    counts = routes.groupBy("dep_iata", "arr_iata").agg(F.count(F.lit(1)).alias("reports"))
    return counts.orderBy(F.col("reports").desc(), "dep_iata", "arr_iata").limit(TOP_ROUTES)

"""Reports enriched with the airport details that were valid when they arrived."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.enrich import enrich
from contrail.plans import pipeline as P
from contrail.schemas import MESSAGE_ID_COLUMNS
from contrail.sources.airports import airport_versions
from contrail.sources.tables import read_table

#: When the airport list began to be corrected.
FIRST_CORRECTION = _dt.datetime(2026, 3, 1, tzinfo=_dt.timezone.utc)
COLUMNS = [
    *MESSAGE_ID_COLUMNS, "reg_number", "dep_iata", "arr_iata", "type", "dep_pos", "arr_pos", "Departure", "Arrival",
]


def run_point_in_time_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str, first_correction: _dt.datetime = FIRST_CORRECTION
) -> dict[str, str]:
    """Batch job: write the dated airport versions, then the reports enriched from them.

    A later correction of the airport list adds a version and leaves the reports
    that arrived before it as they were. Writes ``airport_versions`` and
    ``enriched`` under ``out_dir``.
    """
    out = {name: f"{out_dir}/{name}" for name in ("airport_versions", "enriched")}
    airport_versions(read_table(spark, data_dir, "airports"), first_correction).write.mode("overwrite").parquet(out["airport_versions"])
    versions = spark.read.parquet(out["airport_versions"])
    rows = enrich(P.decoded(spark, data_dir), versions, as_of="msg_ts")
    rows.select(*COLUMNS).write.mode("overwrite").parquet(out["enriched"])
    return out

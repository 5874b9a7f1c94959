"""The current state as documents for a search index, one per aircraft."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.state import messages_to_state
from contrail.schemas import SERVING_COLUMNS, SERVING_SCHEMA

_KINDS = {T.StructType: "geo_point", T.StringType: "keyword", T.FloatType: "float", T.IntegerType: "integer", T.LongType: "long"}


def index_mapping() -> dict:
    """Field types of the index: points, keywords, floats and integers."""
    return {"mappings": {"properties": {f.name: {"type": _KINDS[type(f.dataType)]} for f in SERVING_SCHEMA.fields}}}


def index_documents(state: DataFrame) -> DataFrame:
    """``doc_id`` (the registration) and ``document``; standard JSON has no NaN or infinity, so these become null."""
    for name in ("alt", "dir"):
        state = state.withColumn(name, F.when(F.abs(name) < float("inf"), F.col(name)))
    return state.select(F.col("reg_number").alias("doc_id"), F.struct(*SERVING_COLUMNS).alias("document"))


def run_state_to_index(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Batch job: write ``documents`` (one JSON object a line) and the index ``mapping`` under ``out_dir``."""
    out = {name: f"{out_dir}/{name}" for name in ("documents", "mapping")}
    index_documents(messages_to_state(spark, data_dir)).write.mode("overwrite").json(out["documents"])
    spark.range(1).select(F.lit(json.dumps(index_mapping())).alias("value")).write.mode("overwrite").text(out["mapping"])
    return out


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Written documents as typed columns after their ``doc_id``."""
    schema = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("document", SERVING_SCHEMA)])
    return spark.read.schema(schema).json(path).select("doc_id", "document.*")

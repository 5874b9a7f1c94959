"""Dashboard figures for any range of hours, from small summaries stored per hour.

A summary holds an exact count and two sketches of bounded size: one of the
distinct aircraft (HyperLogLog) and one of the speeds' distribution (KLL).
Sketches of several hours merge into that of the whole range, so a range is
answered without reading its reports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import pipeline as P

HOUR = 3600
#: 2**14 registers: the estimate's standard error is 0.8 percent. Ranks of speeds are off by 0.3 percent or so.
REGISTERS_LOG2, SPEED_SKETCH = 14, 1000


def hourly_summaries(rows: DataFrame) -> DataFrame:
    """One summary per hour of report time and flight type; rows without a report time are left out."""
    hour = F.col("updated") - F.pmod("updated", F.lit(HOUR))
    return rows.where(F.col("updated").isNotNull()).groupBy(hour.alias("hour"), "type").agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg("reg_number", F.lit(REGISTERS_LOG2)).alias("aircraft"),
        F.kll_sketch_agg_bigint(F.col("speed").cast("bigint"), SPEED_SKETCH).alias("speeds"),
    )


def range_figures(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Figures per flight type for the ``hours`` up to the end of each hour that has a summary.

    Each summary is copied to the ranges that cover it; no range reads more than its own hours' summaries.
    """
    ends = summaries.select((F.col("hour") + HOUR).alias("range_end")).distinct()
    covering = F.sequence(F.col("hour") + HOUR, F.col("hour") + hours * HOUR, F.lit(HOUR).cast("bigint"))
    covered = summaries.withColumn("range_end", F.explode(covering)).join(ends, "range_end")
    speeds = F.col("speeds")
    merged = covered.groupBy("range_end", "type").agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft"),
        F.kll_merge_agg_bigint("speeds", SPEED_SKETCH).alias("speeds"),
    )

    def speed(share: float):
        return F.when(F.kll_sketch_get_n_bigint(speeds) > 0, F.kll_sketch_get_quantile_bigint(speeds, F.lit(share))).cast("int")

    return merged.select(
        (F.col("range_end") - hours * HOUR).alias("range_start"), "range_end", "type", "reports", "aircraft",
        speed(0.5).alias("speed_p50"), speed(0.9).alias("speed_p90"),
    )


def run_hourly_summaries(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Batch job: write the hourly summaries of all landed messages to ``out_path``."""
    hourly_summaries(P.conformed(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return out_path

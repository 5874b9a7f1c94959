"""Tables stored as folders, busy keys, odd report times and interrupted snapshots. All rows are made up for the tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from contrail.plans import quality
from contrail.sources.tables import stream_table


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, scratch):
    whole = spark.read.parquet(f"{small_dir}/flight_messages.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/flight_messages.parquet")
    stream = stream_table(spark, scratch, "flight_messages", max_files_per_trigger=1)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True)
    query.start(f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == whole.count() > 0


def test_late_reports_survive_any_report_time(spark, scratch):
    times = [1_772_323_200, 1_772_323_200_000, 1_772_323_200_000_000, 2**63 - 1, -(2**63)]
    payloads = [(0, k, bytearray(json.dumps({"reg_number": str(k), "updated": t}).encode())) for k, t in enumerate(times)]
    frame = spark.createDataFrame(payloads, "partition_id int, msg_offset long, payload binary")
    frame.select("*", F.timestamp_seconds(F.lit(1_772_330_000)).alias("msg_ts"), F.lit("flight").alias("topic")).write.parquet(
        f"{scratch}/flight_messages.parquet"
    )
    assert {r.msg_offset: r.lag_seconds for r in quality.late_reports(spark, scratch).collect()} == {0: 6800, 4: None}

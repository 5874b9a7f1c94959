"""Periods in which each aircraft was in contact, kept by a stream.

The stream keeps only the sessions that a later message could still extend. A
message is late when it arrives more than an hour after its report time, and late
ones go to a side output. So once the newest arrival is two hours past a session's
last report, nothing can extend the session: it is written out and forgotten.

Micro-batch ``n`` reads the open sessions that batch ``n - 1`` left and writes its own
``open``, ``closed`` and ``late`` folders. A batch that runs again overwrites them with the
same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.enrich import enrich
from contrail.operators.sequences import activity_spans, sessions
from contrail.operators.serving import serving_conform
from contrail.schemas import MESSAGE_ID_COLUMNS
from contrail.sources.messages import decode_messages
from contrail.sources.tables import remove_made_folder, spread_rows, stream_table
from contrail.streaming.jobs import StreamRun, static_dimension

#: Seconds without a report that end a session, and the delay from which a message is late.
SILENCE = 3600
SESSION = "reg_number string, first bigint, last bigint, reports bigint"


def arrived_late() -> Column:
    """Whether a message arrived more than ``SILENCE`` after its report time."""
    return F.unix_micros("msg_ts").cast("decimal(20,0)") > (F.col("updated").cast("decimal(20,0)") + SILENCE) * 1_000_000


def start_contact_sessions(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Messages to contact sessions per aircraft, under ``run.out_dir``. Messages must arrive in the order of ``msg_ts``."""
    dim = static_dimension(spark, data_dir)

    def folder(name: str, batch_id: int) -> str:
        return f"{run.out_dir}/{name}/batch={batch_id}"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(F.unix_micros("msg_ts")).alias("newest"))
        open_before = spark.createDataFrame([], SESSION)
        if batch_id:
            open_before = spark.read.schema(SESSION).parquet(folder("open", batch_id - 1))
            newest = newest.unionByName(spark.read.schema(newest.schema).parquet(folder("clock", batch_id - 1))).agg(F.max("newest").alias("newest"))
        newest.coalesce(1).write.mode("overwrite").parquet(folder("clock", batch_id))
        clock = spark.read.schema(newest.schema).parquet(folder("clock", batch_id)).first().newest

        reports = serving_conform(enrich(decode_messages(spread_rows(batch)), dim)).where(F.col("updated").isNotNull())
        taken = reports.select(*MESSAGE_ID_COLUMNS, "reg_number", "updated", arrived_late().alias("late")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            taken.where("late").drop("late").write.mode("overwrite").parquet(folder("late", batch_id))
            spans = activity_spans(taken.where("NOT late"), "reg_number", "updated", SILENCE)
            merged = sessions(spans.unionByName(open_before), "reg_number", SILENCE).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                over = F.lit(clock) > (F.col("last").cast("decimal(20,0)") + 2 * SILENCE) * 1_000_000
                merged.where(over).write.mode("overwrite").parquet(folder("closed", batch_id))
                merged.where(~over).write.mode("overwrite").parquet(folder("open", batch_id))
                run.made.append(folder("open", batch_id))
            finally:
                merged.unpersist()
        finally:
            taken.unpersist()
        # Only the last batch can run again, and it needs the one before.
        if (spent := folder("open", batch_id - 2)) in run.made:
            remove_made_folder(spark, spent)
            run.made.remove(spent)

    source = source if source is not None else stream_table(spark, data_dir, "flight_messages", run.max_files_per_trigger)
    return run.start(source.writeStream.foreachBatch(each_batch))


def read_contact_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far: the closed ones of every batch and the open ones of the last."""
    last = spark.read.parquet(f"{out_dir}/clock").select(F.max("batch")).first()[0]
    still = spark.read.schema(SESSION).parquet(f"{out_dir}/open/batch={last}").withColumn("closed", F.lit(False))
    ended = spark.read.schema(SESSION).option("recursiveFileLookup", True).parquet(f"{out_dir}/closed").withColumn("closed", F.lit(True))
    return still.unionByName(ended).select(
        "reg_number", F.col("first").alias("first_updated"), F.col("last").alias("last_updated"), "reports", "closed"
    )

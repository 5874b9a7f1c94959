"""Streaming jobs: enrichment, quarantine, CSV ingest, state tables, publishing, counts, dedup.

Message jobs read the landed message files of ``data_dir`` by default; pass
``source`` (for example ``contrail.sources.kafka.stream_topic(...)``) to run
them on a live topic instead. The airport list is always read from ``data_dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.columns import utc_day
from contrail.operators.enrich import enrich
from contrail.operators.latest import latest_per_key
from contrail.operators.lineage import cut_lineage
from contrail.operators.serving import narrow_to_serving, with_serving_reason
from contrail.plans import pipeline as P
from contrail.plans.publish import as_messages
from contrail.schemas import MESSAGE_ID_COLUMNS, SERVING_COLUMNS
from contrail.sources import state_table
from contrail.sources.airports import airport_dimension
from contrail.sources.flight_csv import csv_typed_and_rejects, lines_by_header
from contrail.sources.messages import report_fields, with_decode
from contrail.sources.snapshots import snapshot_records
from contrail.sources.tables import path_exists, read_table, spread_rows, stream_table


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its outputs."""

    checkpoint: str
    out_dir: str
    available_now: bool = True
    max_files_per_trigger: int | None = None
    # A state-table stream folds its batches into a snapshot every this many batches.
    snapshot_every: int = 20
    # Whether a message stream records each batch's figures (``read_freshness``).
    record_freshness: bool = False
    # Set by a reset, so that the side outputs of the new run start empty.
    generation: str = ""
    # Folders with state that this run wrote; upkeep removes no others.
    made: list[str] = field(default_factory=list)

    def side_output(self, name: str) -> str:
        """Folder of a side output, such as ``quarantine``."""
        return f"{self.out_dir}/{name}{self.generation}"

    def start(self, writer) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if self.available_now else writer
        return writer.start()


def static_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension, built once when the stream starts and read back each batch."""
    return cut_lineage(airport_dimension(read_table(spark, data_dir, "airports")))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema_of: DataFrame) -> DataFrame:
    """Every batch folder under ``root`` as one table, without the batch column."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema_of.schema)
    return spark.read.parquet(root).drop("batch")


def _keep_state(spark: SparkSession, run: StreamRun, reduced: DataFrame, batch_id: int) -> None:
    """Write a micro-batch's latest rows to the state table, and every few batches fold them into a snapshot."""
    path = f"{run.out_dir}/state"
    written = [state_table.write_state_batch(reduced, path, batch_id)]
    if batch_id % run.snapshot_every == run.snapshot_every - 1:
        written.append(state_table.snapshot_state(spark, path, batch_id))
    run.made.extend(folder for folder in written if folder not in run.made)


def state_upkeep(spark: SparkSession, run: StreamRun, reading_seconds: float = 600) -> None:
    """Fold a stopped stream's state table into one snapshot and remove what that replaces (``state_table.fold_state``).

    The table reads the same before and after, and the stream goes on from its
    checkpoint. Folders that an earlier process wrote are no longer read, but stay.
    """
    state_table.fold_state(spark, f"{run.out_dir}/state", run.made, reading_seconds)


def start_messages_to_state(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Messages to the current-state table, with quarantine and rejects side outputs.

    Writes ``state``, ``quarantine`` and ``rejects`` under ``run.out_dir``.
    """
    dim = static_dimension(spark, data_dir)
    out = run.out_dir

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decode(spread_rows(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(
                decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_ID_COLUMNS, "reason"),
                run.side_output("quarantine"), batch_id,
            )
            reports = decoded.select(*MESSAGE_ID_COLUMNS, *report_fields("_r"))
            classified = with_serving_reason(enrich(reports, dim)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                _write_batch(
                    classified.where(F.col("reason").isNotNull()).select(*MESSAGE_ID_COLUMNS, "reg_number", "reason"),
                    run.side_output("rejects"), batch_id,
                )
                accepted = narrow_to_serving(classified.where(F.col("reason").isNull()))
                reduced = latest_per_key(
                    accepted, "reg_number", P.MESSAGE_ORDER, SERVING_COLUMNS, keep_order_as=state_table.ORDER_COLUMN
                )
                _keep_state(spark, run, reduced, batch_id)
                if run.record_freshness and not path_exists(spark, f"{_batch_path(run.side_output('freshness'), batch_id)}/_SUCCESS"):
                    _write_batch(_freshness(spark, f"{out}/state", batch, accepted, batch_id), run.side_output("freshness"), batch_id)
            finally:
                classified.unpersist()
        finally:
            decoded.unpersist()

    source = source if source is not None else stream_table(spark, data_dir, "flight_messages", run.max_files_per_trigger)
    return run.start(source.writeStream.foreachBatch(each_batch))


def _freshness(spark: SparkSession, state_path: str, batch: DataFrame, accepted: DataFrame, batch_id: int) -> DataFrame:
    """One row of figures for a micro-batch whose state rows are written.

    They follow from the batch and the batches before it alone, so a batch that runs again records the same.
    """
    figures = [
        batch.agg(F.max("msg_ts").alias("batch_time")),
        accepted.agg(F.count("*").alias("rows_applied"), F.max("updated").alias("newest_updated")),
        state_table.changed_keys(spark, state_path, batch_id).agg(F.count("*").alias("keys_changed")),
    ]
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    row = joined.agg(*[F.max(c).alias(c) for c in joined.columns]).where("batch_time IS NOT NULL")
    lag = F.unix_micros("batch_time").cast("decimal(20,0)") / 1_000_000 - F.col("newest_updated")
    return row.select(
        F.date_from_unix_date(utc_day("batch_time")).alias("batch_date"), "rows_applied", "keys_changed", "newest_updated",
        "batch_time", F.floor(lag).try_cast("bigint").alias("lag_seconds"),
    )


def start_snapshots_to_state(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """API snapshots to the current-state table, with a rejects side output."""
    dim = static_dimension(spark, data_dir)
    out = run.out_dir

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = with_serving_reason(enrich(snapshot_records(batch), dim)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(
                classified.where(F.col("reason").isNotNull()).select("snapshot_id", "element_index", "reg_number", "reason"),
                run.side_output("rejects"), batch_id,
            )
            accepted = narrow_to_serving(classified.where(F.col("reason").isNull()))
            reduced = latest_per_key(
                accepted, "reg_number", P.SNAPSHOT_ORDER, SERVING_COLUMNS, keep_order_as=state_table.ORDER_COLUMN
            )
            _keep_state(spark, run, reduced, batch_id)
        finally:
            classified.unpersist()

    source = source if source is not None else stream_table(spark, data_dir, "api_snapshots", run.max_files_per_trigger)
    return run.start(source.writeStream.foreachBatch(each_batch))


def _csv_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """A micro-batch of landed CSV lines; raw lines are read by their files' headers first."""
    return lines_by_header(batch, batch_id) if "value" in batch.columns else batch


def start_csv_to_state(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Flight CSV lines to the current-state table; the last valid line of an aircraft wins, by ``line_id``.

    Side outputs: ``csv_rejects`` (lines with a bad cell) and ``rejects``
    (null keys and invalid points). ``source`` may be ``stream_csv_text(...)``,
    which reads CSV files as they land.
    """
    dim = static_dimension(spark, data_dir)
    out = run.out_dir

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = csv_typed_and_rejects(_csv_lines(batch, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = lines.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "reason")
            _write_batch(bad, run.side_output("csv_rejects"), batch_id)
            typed = lines.where(F.col("reason").isNull()).drop("reason", "source_file", "line_no")
            classified = with_serving_reason(enrich(typed, dim))
            refused = classified.where(F.col("reason").isNotNull()).select("line_id", "reg_number", "reason")
            _write_batch(refused, run.side_output("rejects"), batch_id)
            accepted = narrow_to_serving(classified.where(F.col("reason").isNull()))
            reduced = latest_per_key(accepted, "reg_number", P.CSV_ORDER, SERVING_COLUMNS, keep_order_as=state_table.ORDER_COLUMN)
            _keep_state(spark, run, reduced, batch_id)
        finally:
            lines.unpersist()

    source = source if source is not None else stream_table(spark, data_dir, "flight_csv", run.max_files_per_trigger)
    return run.start(source.writeStream.foreachBatch(each_batch))


def start_snapshots_to_messages(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Every record of each new API poll as a report message, in ``<out_dir>/messages``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(as_messages(snapshot_records(batch), ["snapshot_id", "element_index"]), f"{run.out_dir}/messages", batch_id)

    source = source if source is not None else stream_table(spark, data_dir, "api_snapshots", run.max_files_per_trigger)
    return run.start(source.writeStream.foreachBatch(each_batch))


def start_enrich(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Enriched messages appended to ``<out_dir>/enriched`` (exactly-once file sink)."""
    dim = static_dimension(spark, data_dir)
    source = source if source is not None else stream_table(spark, data_dir, "flight_messages", run.max_files_per_trigger)
    reports = with_decode(source).select(*MESSAGE_ID_COLUMNS, *report_fields("_r"))
    enriched = enrich(reports, dim)
    return run.start(enriched.writeStream.format("parquet").option("path", f"{run.out_dir}/enriched").outputMode("append"))


def start_quarantine(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Undecodable messages appended to ``<out_dir>/quarantine`` with their reason."""
    source = source if source is not None else stream_table(spark, data_dir, "flight_messages", run.max_files_per_trigger)
    bad = with_decode(source).where(F.col("reason").isNotNull()).select(*MESSAGE_ID_COLUMNS, "reason")
    return run.start(bad.writeStream.format("parquet").option("path", f"{run.out_dir}/quarantine").outputMode("append"))


def start_csv_ingest(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Flight CSV lines typed as they land: ``accepted`` and ``rejects`` under ``out_dir``.

    ``source`` may be ``stream_csv_text(...)``, which reads CSV files as they land.
    """
    out = run.out_dir

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = csv_typed_and_rejects(_csv_lines(batch, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(
                lines.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "reason"),
                f"{out}/rejects", batch_id,
            )
            _write_batch(lines.where(F.col("reason").isNull()).drop("reason", "source_file", "line_no"), f"{out}/accepted", batch_id)
        finally:
            lines.unpersist()

    source = source if source is not None else stream_table(spark, data_dir, "flight_csv", run.max_files_per_trigger)
    return run.start(source.writeStream.foreachBatch(each_batch))


def start_type_counts(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """Running report counts per flight type, kept in the stream's state store.

    Each batch writes the counts it changed into its own folder; counts only
    grow, so readers take the largest per type.
    """
    dim = static_dimension(spark, data_dir)
    source = source if source is not None else stream_table(spark, data_dir, "flight_messages", run.max_files_per_trigger)
    reports = with_decode(source).select(*MESSAGE_ID_COLUMNS, *report_fields("_r"))
    counts = enrich(reports, dim).groupBy("type").agg(F.count(F.lit(1)).alias("reports"))
    out = run.out_dir

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/counts", batch_id)

    return run.start(counts.writeStream.outputMode("update").foreachBatch(each_batch))


def start_redelivery_dedup(spark: SparkSession, data_dir: str, run: StreamRun, source: DataFrame | None = None) -> StreamingQuery:
    """First arrival of every distinct payload, across micro-batches and restarts.

    The stream's state keeps one small entry per payload digest; each batch
    writes the entries it touched, and readers take the earliest per digest.
    """
    source = source if source is not None else stream_table(spark, data_dir, "flight_messages", run.max_files_per_trigger)
    keyed = source.where(F.col("payload").isNotNull() & (F.octet_length("payload") > 0)).select(
        F.sha2("payload", 256).alias("digest"), F.struct(*P.MESSAGE_ORDER).alias("arrival")
    )
    firsts = keyed.groupBy("digest").agg(F.min("arrival").alias("arrival"))
    out = run.out_dir

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/firsts", batch_id)

    return run.start(firsts.writeStream.outputMode("update").foreachBatch(each_batch))


# Readers of the streaming outputs.

def read_stream_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return state_table.read_versioned_state(spark, f"{out_dir}/state")


def read_freshness(spark: SparkSession, run: StreamRun) -> DataFrame:
    """What each micro-batch of a message stream applied and changed, and how far its newest report lagged behind."""
    return spark.read.parquet(run.side_output("freshness")).drop("batch")


def read_type_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/counts")
    return counts.groupBy("type").agg(F.max("reports").cast("bigint").alias("reports"))


def read_first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    firsts = spark.read.parquet(f"{out_dir}/firsts")
    earliest = firsts.groupBy("digest").agg(F.min("arrival").alias("arrival"))
    return earliest.select(
        F.col("arrival.partition_id").alias("partition_id"),
        F.col("arrival.msg_offset").alias("msg_offset"),
        F.col("arrival.msg_ts").alias("msg_ts"),
    )


def reset_stream(spark: SparkSession, run: StreamRun) -> StreamRun:
    """Empty the state table a stream keeps and return the run with a fresh checkpoint folder.

    The old checkpoint is left as it is; starting the returned run reads all
    landed input again, as a reset requires. Its side outputs go to folders of
    their own (``StreamRun.side_output``), so nothing is listed twice.
    """
    state_table.reset_state(spark, f"{run.out_dir}/state")
    generation = f"-reset-{uuid.uuid4().hex[:8]}"
    return replace(run, checkpoint=f"{run.checkpoint.rstrip('/')}{generation}", generation=generation, made=[])

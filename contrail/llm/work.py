"""Shared steps of the corpus operators: stored intermediates, row filters and bucket blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import new_work_dir, table_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared space and read it back.

    Later steps then depend on files that outlive any executor, and the
    planner knows their size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back.work_path = path
    return back


def release(*tables: DataFrame) -> None:
    """Remove the folders of ``stored`` tables that no later step reads."""
    for df in tables:
        jvm = df.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(df.work_path)
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII text takes the fast built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    )


def keep_documents(docs: DataFrame, kept_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept_ids`` (one column), with their own columns unchanged.

    A null id matches a null id.
    """
    ids = kept_ids.toDF("kept_id")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(ids, F.col("doc")[id_col].eqNullSafe(F.col("kept_id")), "left_semi").select("doc.*")


def split_blocks(members: DataFrame, key: str, spread: str, block: int, size: Column | None = None) -> DataFrame:
    """Deal the members of each bucket to tasks so that every pair meets and no task holds a large bucket.

    A bucket of up to ``block`` members, or of members with that ``size`` in all, stays whole. A larger one is cut into
    g parts by a hash of ``spread``, and each member goes to the g block pairs
    that contain its part, so every pair of members still meets somewhere.
    Adds ``part`` (the member's own part) and ``left_part``/``right_part``
    (the block pair), and leaves the rows of a block pair next to each other.
    ``members`` should be cheap to read twice.
    """
    large = members.groupBy(key).agg(F.ceil((F.count("*") if size is None else F.sum(size)) / block).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64(F.col(spread), F.lit(7)), F.col("parts")).cast("int")
    return (
        members.join(stored(large, "large-buckets"), key, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("left_part", F.least("part", "other"))
        .withColumn("right_part", F.greatest("part", "other"))
        .drop("other", "parts")
        .repartition(key, "left_part", "right_part")
        .sortWithinPartitions(key, "left_part", "right_part", "part", spread)
    )


def groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Runs of rows that agree in the ``keys`` columns, joined across batch borders. Single rows are left out."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if held and tuple(columns[:, 0]) != last:
            yield from _if_several(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            held.append(batch.slice(start, end - start))
            yield from _if_several(held)
            held = []
        held.append(batch.slice(cuts[-2]))
        last = tuple(columns[:, -1])
    yield from _if_several(held)


def _if_several(parts: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(p.num_rows for p in parts) > 1:
        yield pa.Table.from_batches(parts)


def fixed_width(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """A binary column whose values have one length, as a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=kind).reshape(len(values), -1)

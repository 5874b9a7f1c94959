"""Locating tables and the shared working folder.

Tables live as ``<data_dir>/<name>.parquet``. Jobs that must write
intermediate or output tables take their folder from ``spark.checkpoint.dir``,
the shared folder the cluster names for lineage cuts and checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Batch read of one landed table.

    With ``spread``, a scan that yields fewer partitions than the cluster
    has cores (a table landed as a few large files) is spread round-robin
    before CPU-heavy work such as JSON decoding; a scan of many files is
    left as it is.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the cluster's cores when ``df`` has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table.

    A table stored as a folder of part files is watched itself, whatever its
    files are called. A table stored as one file is watched through the data
    folder, taking ``<name>.parquet`` and any later ``<name>-<part>.parquet``
    landed beside it. Files are taken oldest first; the schema is fixed from
    the existing table when the stream starts.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs and checkpoints"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/contrail-{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the cluster's file system."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, through the cluster's file system. A missing folder holds nothing."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_made_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)

"""Readers for the Parquet tables a job starts from."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose repeated keys are promised to be exact copies.

    ``dropDuplicates`` on the key keeps an arbitrary copy, which is fine because
    copies are equal in every column; it aggregates map-side first, so a key
    repeated many times costs one row per partition in the shuffle.
    """
    return df.dropDuplicates([key])


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Digest of a table's files (path, size, modification time); file contents are not read.

    Tables derived from this one are stored under the digest, so a change to
    the table's files leads to a rebuild instead of a stale answer. The digest
    is combined across tasks, so only one row reaches the driver however many
    files the table has; a table of one file needs no job at all.
    """
    from tillscope.operators.integrity import dataset_checksum

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isFile():
        return hashlib.sha256(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}".encode()).hexdigest()[:24]
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime")
    return dataset_checksum(files, ["path", "length", "modificationTime"]).first()["checksum"][:24]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a table folder or a completion marker).

    Asks the Hadoop file system directly (no failing query is run); sessions
    without a JVM gateway fall back to trying to read the marker.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


def marker_exists(spark: SparkSession, path: str) -> bool:
    """True when the completion marker folder ``path`` was written."""
    return path_exists(spark, path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Write a completion marker folder (a one-line text file) at ``path``."""
    import datetime as dt

    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.createDataFrame([(stamp,)], "finished string").coalesce(1).write.mode("overwrite").text(path)

"""Spark session defaults and the shared work folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job assumes: UTC time, ANSI semantics and adaptive
# execution (runtime coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillscope", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The application's folder below the cluster-wide ``spark.checkpoint.dir``.

    Jobs that materialise tables or cut lineage write below it, so the data
    survives the loss of any executor. Spark gives each application its own
    subfolder of the configured directory; tables materialised there are
    reused within the application and never by a later run with other code.
    The setting must come from whoever starts the session; the library never
    invents a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile`` of a zip of it).

    The per-row helpers run as Arrow UDFs inside executors' Python workers,
    which need the package. The zip is written once per application below the
    shared folder when that folder is a mounted path; with a remote store
    (hdfs://, s3a://, ...) ship the package at submit time instead
    (``--py-files``) and this is a no-op.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_work_dir(spark, "pyfiles")
    if "://" in target and not target.startswith("file:"):
        _SHIPPED.add(app)
        return
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "tillscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("tillscope", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def task_slots(spark: SparkSession) -> int:
    """Partitions to spread CPU-heavy per-row work over: the shuffle partition count,
    at least the cluster's default parallelism."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread_if_narrow(df):
    """Round-robin ``df`` over ``task_slots`` partitions when its scan yields fewer.

    A large input already arrives in many splits and is returned unchanged (no
    extra shuffle); a small file with one row group would otherwise run all of
    its per-row parsing in a single task.
    """
    spark = df.sparkSession
    if df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return df.repartition(task_slots(spark))
    return df

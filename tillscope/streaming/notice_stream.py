"""Index notices as they are published and report the earlier notices each may duplicate.

Notices arrive as Parquet files of notice rows. Per micro-batch the job:

1. drops notices already indexed by an earlier batch (a repeated row adds nothing);
2. signs and bands the new notices;
3. probes them against the stored index and against each other: every
   pair sharing a bucket is reported once, oriented so that ``earlier_id`` is
   the earlier notice by (published_at, notice_id), whichever arrived first;
4. appends the new memberships to the stored index without duplicates.

Both lookups send the batch's notices and bucket keys to the scan, where bloom
filters skip the stored row groups that hold none of them.

Index rows and reported pairs carry the micro-batch id, so a batch replayed
after a failure recomputes against the index as it was before that batch and
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.minhash import band_keys
from tillscope.operators import lsh
from tillscope.operators.temporal import bounded_broadcast
from tillscope.plans.notices import shingled, signed
from tillscope.sources.tables import path_exists


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def index_batch(batch: DataFrame, batch_id: int, index_path: str, pairs_path: str) -> None:
    """Index one micro-batch of notices and write the pairs it forms with earlier notices."""
    spark = batch.sparkSession
    docs = batch.dropDuplicates(["notice_id"])
    stored = _read_or_none(spark, index_path)
    prior = None if stored is None else stored.where(F.col("batch_id") != batch_id)
    if prior is not None:
        # Every notice has a row in each band, so one band tells which are known.
        known = lsh.holding(prior.where("band = 0"), "notice_id", docs)
        seen = known.join(bounded_broadcast(docs.select("notice_id")), "notice_id", "left_semi").select("notice_id").distinct()
        docs = docs.join(seen, "notice_id", "left_anti")
    sig = signed(shingled(docs, keep=("published_at",))).select("notice_id", "published_at", "signature")
    members = sig.select(
        "notice_id", "published_at",
        F.posexplode(band_keys(F.col("signature"), lsh.BANDS, lsh.ROWS_PER_BAND)).alias("band", "bucket_key"),
    ).select(
        F.col("band").cast("int").alias("band"), "bucket_key", "notice_id", "published_at", F.lit(batch_id).cast("long").alias("batch_id")
    ).checkpoint()
    pool = members if prior is None else lsh.holding(prior, "bucket_key", members).select(*members.columns).unionByName(members)
    n = bounded_broadcast(members.select("band", "bucket_key", F.col("notice_id").alias("x"), F.col("published_at").alias("tx")))
    o = pool.select("band", "bucket_key", F.col("notice_id").alias("y"), F.col("published_at").alias("ty"))
    hits = n.join(o, ["band", "bucket_key"]).where(F.col("x") != F.col("y")).select("x", "tx", "y", "ty").distinct()
    y_first = (F.col("ty") < F.col("tx")) | ((F.col("ty") == F.col("tx")) & (F.col("y") < F.col("x")))
    pairs = hits.select(
        F.when(y_first, F.col("x")).otherwise(F.col("y")).alias("notice_id"),
        F.when(y_first, F.col("y")).otherwise(F.col("x")).alias("earlier_id"),
    ).distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
    (pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(pairs_path))
    if stored is not None:
        # Only an earlier attempt at this batch can have stored any of these rows.
        attempt = stored.where(F.col("batch_id") == batch_id).select("band", "bucket_key", "notice_id")
        members = members.join(attempt, ["band", "bucket_key", "notice_id"], "left_anti")
    lsh.write_index(members, index_path, "append")


def run_notice_stream(
    spark: SparkSession,
    landing_path: str,
    schema,
    index_path: str,
    pairs_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 4,
) -> None:
    """Process every landed notice file not yet processed, then stop (``availableNow`` trigger)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_path)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: index_batch(df, batch_id, index_path, pairs_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_pairs(spark: SparkSession, pairs_path: str) -> DataFrame:
    """All reported (notice_id, earlier_id) pairs."""
    return spark.read.parquet(pairs_path).select("notice_id", "earlier_id").distinct()

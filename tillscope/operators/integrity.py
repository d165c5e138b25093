"""Integrity checks on curated tables: key uniqueness and content checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows against distinct composite keys; a key with null parts still counts."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
    ).select("rows", "distinct_keys", (F.col("rows") == F.col("distinct_keys")).alias("is_unique"))


def _encode(col: Column) -> Column:
    """Self-delimiting text for one value: null and empty string differ."""
    text = col.cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text))


def partial_digests(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys``: the row count and four sums of 64-bit slices of the rows' digests over ``cols``.

    Digests of several groups, tables or runs add up, so a checksum of all
    rows needs only those of the groups that changed. Values become text, and
    texts a digest, in steps of their own: later steps read each of them several times.
    """
    texts = df.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[F.col(c).cast("string").alias(c) for c in cols])
    digests = texts.select(*[F.col(f"_key_{k}").alias(k) for k in keys], F.sha2(F.concat(*[_encode(F.col(c)) for c in cols]), 256).alias("_digest"))
    # Halves of slices are whole numbers, which add up faster than decimals; a group may have two billion rows.
    half = lambda i: F.sum(F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("bigint")).cast("decimal(20,0)")
    sums = [(half(2 * i) * F.lit(1 << 32) + half(2 * i + 1)).cast("decimal(38,0)").alias(f"s{i}") for i in range(4)]
    return digests.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *sums)


def merged_checksum(digests: DataFrame) -> DataFrame:
    """``row_count`` and ``checksum`` of all rows that ``partial_digests`` summed up."""
    slices = [f"s{i}" for i in range(4)]
    sums = digests.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), *[F.coalesce(F.sum(s), F.lit(0)).cast("decimal(38,0)").alias(s) for s in slices])
    joined = F.concat_ws(":", F.col("row_count").cast("string"), *[F.col(s).cast("string") for s in slices])
    return sums.select("row_count", F.sha2(joined, 256).alias("checksum"))


def dataset_checksum(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Order-independent digest of the multiset of rows over ``cols``, with the row count.

    Each row gets a SHA-256 of its self-delimited values; the digest's four
    64-bit slices are summed over all rows (a commutative combine, so row
    order, partitioning and file layout do not matter) and the sums are hashed
    once more. Decimal columns have a fixed scale, so equal values encode equally.
    """
    return merged_checksum(partial_digests(df.withColumn("_task", F.spark_partition_id()), cols, ["_task"]))

"""Banded LSH index over MinHash signatures and candidate retrieval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.minhash import band_keys, digest_key

BANDS = 48
ROWS_PER_BAND = 8
#: Most keys that a lookup sends to the scan of a stored index as a list.
MAX_LISTED_KEYS = 5_000
#: A list of that many keys meets a false hit in one row group out of twenty. Filters are sized by the keys they hold.
BLOOM_OPTIONS = {
    "parquet.bloom.filter.enabled#bucket_key": "true",
    "parquet.bloom.filter.enabled#notice_id": "true",
    "parquet.bloom.filter.fpp#bucket_key": "0.00001",
    "parquet.bloom.filter.fpp#notice_id": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#bucket_key": "10",
    "parquet.bloom.filter.candidates.number#notice_id": "10",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}


def lsh_index(signatures: DataFrame, id_col: str = "notice_id", bands: int = BANDS, rows: int = ROWS_PER_BAND, keep: Sequence[str] = ()) -> DataFrame:
    """One membership row ``(band, bucket_key, id)`` per document and band, with the ``keep`` columns of the document.

    A narrow map over the signatures: no shuffle until the index is used.
    """
    return signatures.select(
        id_col, *keep, F.posexplode(band_keys(F.col("signature"), bands, rows)).alias("band", "bucket_key")
    ).select(F.col("band").cast("int").alias("band"), "bucket_key", id_col, *keep)


def write_index(index: DataFrame, path: str, mode: str = "overwrite", placed: bool = False) -> None:
    """Store memberships partitioned by band and sorted by bucket key inside each file.

    Parquet min/max statistics on the sorted key then let a lookup of one
    bucket skip all but one row group of one band folder. Bloom filters on
    bucket keys and notices do the same for lists of them (see ``holding``).
    ``placed`` says that the rows of a band already lie in few partitions.
    """
    (
        (index if placed else index.hint("rebalance", "band"))
        .sortWithinPartitions("band", "bucket_key")
        .write.mode(mode)
        .options(**BLOOM_OPTIONS)
        .partitionBy("band")
        .parquet(path)
    )


def holding(index: DataFrame, column: str, wanted: DataFrame, most: int = MAX_LISTED_KEYS) -> DataFrame:
    """A stored index without the row groups that hold none of the ``wanted`` values of ``column``.

    Put it before a join on ``column``, whose result stays the same. Up to
    ``most`` values go to the scan as a list, which Parquet checks against its
    bloom filters; with more of them nearly every row group has a hit, and the
    index comes back as it is.
    """
    keys = [row[0] for row in wanted.select(column).distinct().limit(most + 1).collect()]
    return index if len(keys) > most else index.where(F.col(column).isin(keys))


def bucket_sizes(index: DataFrame) -> DataFrame:
    """Members per bucket ``(band, bucket_key, size)``."""
    return index.groupBy("band", "bucket_key").agg(F.count(F.lit(1)).alias("size"))


def candidates(index: DataFrame, probes: DataFrame, id_col: str = "notice_id") -> DataFrame:
    """Distinct ``(probe_id, candidate_id)``: other documents sharing any bucket with the probe."""
    return candidates_with_bucket_size(index, probes, id_col).select("probe_id", "candidate_id")


def candidates_with_bucket_size(index: DataFrame, probes: DataFrame, id_col: str = "notice_id") -> DataFrame:
    """``(probe_id, candidate_id, min_size)``: the smallest shared bucket of each candidate pair.

    Bucket sizes are counted over the whole index, the probe included. A
    candidate survives a cap ``c`` exactly when ``min_size <= c``, so every cap
    is answered from this one join.
    """
    sizes = bucket_sizes(index)
    probe_rows = index.join(probes.select(F.col("probe_id").alias(id_col)).distinct(), id_col, "left_semi")
    p = probe_rows.join(sizes, ["band", "bucket_key"]).select("band", "bucket_key", F.col(id_col).alias("probe_id"), "size")
    c = index.select("band", "bucket_key", F.col(id_col).alias("candidate_id"))
    return (
        p.join(c, ["band", "bucket_key"])
        .where(F.col("probe_id") != F.col("candidate_id"))
        .groupBy("probe_id", "candidate_id")
        .agg(F.min("size").alias("min_size"))
    )


def group_index(signatures: DataFrame, id_col: str = "notice_id", bands: int = BANDS, rows: int = ROWS_PER_BAND) -> tuple[DataFrame, DataFrame]:
    """(group_index, members) for documents grouped by equal signature.

    Documents with equal signatures sit in exactly the same buckets, so the
    bucket structure is kept once per distinct signature: ``group_index`` has
    ``(band, bucket_key, group, size)`` with ``size`` the bucket's member count
    over all documents, and ``members`` maps ``id_col`` to its ``group``.
    Most buckets hold a single document, which finds no candidate there, so
    only buckets of two or more are listed.
    Signatures stay where they are. Only bucket keys are shuffled, once and by
    ranges, so that both sums and the stored table need no other order.
    """
    grouped = signatures.select(id_col, "signature", digest_key(F.col("signature")).alias("group"))
    placed = lsh_index(grouped, "group", bands, rows).repartitionByRange("band", "bucket_key")
    counted = placed.groupBy("band", "bucket_key", "group").agg(F.count(F.lit(1)).alias("m"))
    size = F.sum("m").over(Window.partitionBy("band", "bucket_key"))
    return counted.select("band", "bucket_key", "group", size.alias("size")).where("size > 1"), grouped.select(id_col, "group")


def linked_groups(gindex: DataFrame, probe_groups: DataFrame) -> DataFrame:
    """``(probe_group, group, min_size)``: groups sharing a bucket with each probe group (itself included, if any document shares one with it)."""
    p = gindex.join(probe_groups, "group", "left_semi").select("band", "bucket_key", F.col("group").alias("probe_group"), "size")
    c = gindex.select("band", "bucket_key", "group")
    return p.join(c, ["band", "bucket_key"]).groupBy("probe_group", "group").agg(F.min("size").alias("min_size"))


def candidate_counts(linked: DataFrame, members: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Candidates of one member of each probe group: ``n_none`` without a cap, and ``n_<cap>`` for each cap.

    Group sizes are summed; the member itself, found in its own group, is taken off.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("m"))
    others = F.col("m") - (F.col("group") == F.col("probe_group")).cast("bigint")
    return linked.join(sizes, "group").groupBy("probe_group").agg(
        F.sum(others).alias("n_none"), *[F.sum(F.when(F.col("min_size") <= c, others)).alias(f"n_{c}") for c in caps]
    )


def group_candidates(gindex: DataFrame, members: DataFrame, probes: DataFrame, id_col: str = "notice_id") -> DataFrame:
    """``(probe_id, candidate_id, min_size)`` from the group-level index, expanded to member documents.

    The bucket join runs once per distinct signature, so a large group of
    copies (or of documents without shingles, which all share every bucket)
    costs one row per bucket in the join instead of one per copy; the
    expanded result equals ``candidates_with_bucket_size`` on the full index.
    """
    probe_groups = probes.select(F.col("probe_id").alias(id_col)).distinct().join(members, id_col).select(
        F.col(id_col).alias("probe_id"), F.col("group").alias("pg")
    )
    linked = linked_groups(gindex, probe_groups.select(F.col("pg").alias("group")).distinct())
    group_pairs = linked.select(F.col("probe_group").alias("pg"), F.col("group").alias("cg"), "min_size")
    expanded = (
        probe_groups.join(group_pairs, "pg")
        .join(members.select(F.col(id_col).alias("candidate_id"), F.col("group").alias("cg")), "cg")
        .where(F.col("probe_id") != F.col("candidate_id"))
    )
    return expanded.select("probe_id", "candidate_id", "min_size")


def capped_candidates(with_size: DataFrame, caps: Sequence[int]) -> DataFrame:
    """``(cap, probe_id, candidate_id)`` for each cap: buckets above the cap are skipped whole."""
    return (
        with_size.select("probe_id", "candidate_id", "min_size", F.explode(F.array(*[F.lit(c) for c in caps])).alias("cap"))
        .where(F.col("min_size") <= F.col("cap"))
        .select(F.col("cap").cast("int").alias("cap"), "probe_id", "candidate_id")
    )

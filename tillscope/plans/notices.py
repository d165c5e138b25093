"""Near-duplicate tender notices: normalisation, shingles, MinHash, LSH and their reports.

Queries take ``(spark, data_dir)`` and read ``notices`` and ``labelled_pairs``
from that folder. Notices repeated under one ``notice_id`` are exact copies
and count once. Building blocks take DataFrames so they compose.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.minhash import NUM_HASHES, SEED, agreement, minhash_signature, shingle_hashes
from tillscope.functions.text import jaccard, normalize_text, with_text_features
from tillscope.operators import lsh
from tillscope.operators.components import connected_components
from tillscope.operators.similarity_join import (
    distinct_sets,
    expand_to_documents,
    prefix_candidates,
    similar_pairs,
    verify,
)
from tillscope.session import new_work_dir, shared_root, ship_package, task_slots
from tillscope.sources.reports import write_report
from tillscope.sources.tables import distinct_rows, marker_exists, read_table, table_fingerprint, write_marker

# Jaccard at or above which a pair is called "same".
SAME_THRESHOLD = 0.5
# Bucket caps compared by the cap sweep.
BUCKET_CAPS = (25, 50, 100)
# Band x row splits of the 384-value signature compared by the banding sweep.
BANDING_SPLITS = ((48, 8), (96, 4), (128, 3), (64, 6))
# Left edges of the ten similarity bins of the survival curve; the last bin ends at 1.01.
SURVIVAL_EDGES = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


# ---------------------------------------------------------------- inputs


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice_id, spread over the task slots for the text stages that follow.

    Copies are removed with map-side combining first; the round-robin spread
    then keeps adaptive execution from packing the whole corpus into one or two
    tasks ahead of the CPU-heavy normalisation and MinHash.
    """
    return distinct_rows(read_table(spark, data_dir, "notices"), "notice_id").repartition(task_slots(spark))


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs as stored, repeats kept, with the label lower-cased."""
    return read_table(spark, data_dir, "labelled_pairs").select(
        "notice_id_a", "notice_id_b", F.lower("label").alias("label")
    )


def normalized(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select("notice_id", "portal_id", normalize_text(F.col("title"), F.col("body")).alias("normalized_text"))


def shingled(docs: DataFrame, keep: Sequence[str] = ("portal_id",)) -> DataFrame:
    """notice_id, n_words, shingles_3, shingles_5 (plus ``keep`` columns)."""
    ship_package(docs.sparkSession)
    return with_text_features(docs, ("notice_id", *keep))


def signed(shingle_df: DataFrame) -> DataFrame:
    """Adds the MinHash signature of ``shingles_5``."""
    ship_package(shingle_df.sparkSession)
    return shingle_df.withColumn("signature", minhash_signature(shingle_hashes(F.col("shingles_5"))))


FEATURE_COLUMNS = ("notice_id", "portal_id", "published_at", "title", "n_words", "shingles_3", "shingles_5", "signature")


def features_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored per-notice features of this notices table and MinHash settings."""
    fp = table_fingerprint(spark, data_dir, "notices")
    return f"{shared_root(spark)}/notice_features/{fp}-{NUM_HASHES}h-s{SEED}"


def notice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per notice: portal, publication time, title, word count, shingle sets and MinHash signature.

    Normalisation, shingling and signing are the expensive, Python-side part
    of every notice query, so they run once per notices table: the result is
    stored below the shared folder (keyed by the table's files and the MinHash
    settings) and later queries read it.
    """
    path = features_path(spark, data_dir)
    if not marker_exists(spark, f"{path}/_built"):
        feats = signed(shingled(notices(spark, data_dir), keep=("portal_id", "published_at", "title")))
        feats.select(*FEATURE_COLUMNS).write.mode("overwrite").option("compression", "zstd").parquet(path)
        write_marker(spark, f"{path}/_built")
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def pair_feature_table(spark: SparkSession, data_dir: str, with_signature: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Features of the notices named by labelled pairs (from the stored feature table)."""
    pairs = read_table(spark, data_dir, "labelled_pairs")
    ids = pairs.select(F.col("notice_id_a").alias("notice_id")).unionByName(pairs.select(F.col("notice_id_b").alias("notice_id")))
    cols = ["notice_id", *keep, "n_words", "shingles_3", "shingles_5"] + (["signature"] if with_signature else [])
    return notice_features(spark, data_dir).join(ids.distinct(), "notice_id", "left_semi").select(*cols)


def attach(pairs: DataFrame, features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds ``<col>_a`` and ``<col>_b`` for both notices of each pair; an unknown id is an error."""
    fa = features.select(F.col("notice_id").alias("_ida"), *[F.col(c).alias(f"{c}_a") for c in cols], F.lit(True).alias("_ka"))
    fb = features.select(F.col("notice_id").alias("_idb"), *[F.col(c).alias(f"{c}_b") for c in cols], F.lit(True).alias("_kb"))
    joined = pairs.join(fa, pairs["notice_id_a"] == fa["_ida"], "left").join(fb, pairs["notice_id_b"] == fb["_idb"], "left")
    missing = F.when(
        F.col("_ka").isNull() | F.col("_kb").isNull(),
        F.raise_error(F.concat(F.lit("labelled pair names an unknown notice: "), F.col("notice_id_a"), F.lit(" / "), F.col("notice_id_b"))),
    )
    first = f"{cols[0]}_a"
    return joined.withColumn(first, F.coalesce(missing.cast(joined.schema[first].dataType), F.col(first))).drop("_ida", "_idb", "_ka", "_kb")


# ---------------------------------------------------------------- text and exact similarity


def normalize_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical text of each notice, ignoring formatting, codes, amounts, dates and boilerplate."""
    return normalized(notices(spark, data_dir))


def notice_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 3-word and 5-word shingles of each normalised notice."""
    return notice_features(spark, data_dir).select("notice_id", "n_words", "shingles_3", "shingles_5")


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs with exact 3- and 5-shingle Jaccard."""
    feats = pair_feature_table(spark, data_dir)
    rows = attach(labelled_pairs(spark, data_dir), feats, ["shingles_3", "shingles_5"])
    return rows.select(
        F.col("notice_id_a").alias("id_a"),
        F.col("notice_id_b").alias("id_b"),
        "label",
        jaccard(F.col("shingles_3_a"), F.col("shingles_3_b")).alias("jaccard_3"),
        jaccard(F.col("shingles_5_a"), F.col("shingles_5_b")).alias("jaccard_5"),
    )


def pair_similarity(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Exact Jaccard of every labelled pair at shingle sizes 3 and 5; also written as a CSV report."""
    scored = scored_pairs(spark, data_dir)
    write_report(scored, report_path or new_work_dir(spark, "pair_similarity"))
    return scored


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs per label exactly as stored."""
    return read_table(spark, data_dir, "labelled_pairs").groupBy("label").agg(F.count(F.lit(1)).alias("pairs"))


def _long_scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        "label",
        F.explode(F.array(
            F.struct(F.lit(3).alias("shingle_size"), F.lit("jaccard_3").alias("score"), F.col("jaccard_3").alias("value")),
            F.struct(F.lit(5).alias("shingle_size"), F.lit("jaccard_5").alias("score"), F.col("jaccard_5").alias("value")),
        )).alias("s"),
    ).select("label", "s.*")


def similarity_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair count, median and mean Jaccard per label and shingle size."""
    return _long_scores(scored_pairs(spark, data_dir)).groupBy("label", "shingle_size").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile(F.col("value"), F.lit(0.5)).alias("median_jaccard"),
        F.avg("value").alias("mean_jaccard"),
    )


def confusion(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """TP/FP/TN/FN per score column and threshold; 'same' (lower-cased) is the positive label."""
    long = _long_scores(scored).select(
        "score", "label", "value", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    )
    predicted = F.col("value") >= F.col("threshold")
    actual = F.col("label") == "same"
    return long.groupBy("score", "threshold").agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
    )


def threshold_errors(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """False positives and negatives per score column at Jaccard 0.5; also written as CSV."""
    result = confusion(scored_pairs(spark, data_dir), [SAME_THRESHOLD])
    write_report(result, report_path or new_work_dir(spark, "threshold_errors"))
    return result


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error counts, accuracy and F1 at thresholds 0.05, 0.10, ..., 0.95."""
    grid = [round(0.05 * i, 2) for i in range(1, 20)]
    c = confusion(scored_pairs(spark, data_dir), grid)
    tp, fp, tn, fn = (F.col(x) for x in ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    f1_den = 2 * tp + fp + fn
    return c.select(
        "*",
        F.try_divide(tp + tn, tp + fp + tn + fn).cast("double").alias("accuracy"),
        F.when(f1_den == 0, F.lit(0.0)).otherwise(2 * tp / f1_den).alias("f1"),
    )


def example_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first labelled pair of 'same' and of 'different', with both titles and scores."""
    scored = scored_pairs(spark, data_dir).where(F.col("label").isin("same", "different"))
    first = scored.groupBy("label").agg(F.min(F.struct("id_a", "id_b", "jaccard_3", "jaccard_5")).alias("f")).select("label", "f.*")
    titles = notice_features(spark, data_dir).select("notice_id", "title")
    ta = titles.select(F.col("notice_id").alias("id_a"), F.col("title").alias("title_a"))
    tb = titles.select(F.col("notice_id").alias("id_b"), F.col("title").alias("title_b"))
    return first.join(ta, "id_a", "left").join(tb, "id_b", "left").select(
        "label", "id_a", "id_b", "title_a", "title_b", "jaccard_3", "jaccard_5"
    )


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank (a bounded top-k, then a tiny window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_portals(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` portals publishing the most notices."""
    counts = notices(spark, data_dir).groupBy("portal_id").agg(F.count(F.lit(1)).alias("notices"))
    return _ranked(counts, [F.desc("notices"), F.asc("portal_id")], k).select("rank", "portal_id", "notices")


# ---------------------------------------------------------------- MinHash


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """384-value MinHash signature of each notice's 5-word shingle set."""
    return notice_features(spark, data_dir).select("notice_id", "signature")


def pair_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = pair_feature_table(spark, data_dir, with_signature=True)
    rows = attach(labelled_pairs(spark, data_dir), feats, ["shingles_5", "signature"])
    exact = jaccard(F.col("shingles_5_a"), F.col("shingles_5_b"))
    est = agreement(F.col("signature_a"), F.col("signature_b"))
    return rows.select(
        "notice_id_a", "notice_id_b", "label", exact.alias("exact_jaccard"), est.cast("double").alias("minhash_jaccard")
    ).withColumn("absolute_error", F.abs(F.col("minhash_jaccard") - F.col("exact_jaccard")))


def minhash_pair_errors(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Exact 5-shingle Jaccard against the MinHash estimate for every labelled pair; also written as CSV."""
    errors = pair_errors(spark, data_dir)
    write_report(errors, report_path or new_work_dir(spark, "minhash_pair_errors"))
    return errors


def minhash_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, 95th percentile and maximum MinHash error."""
    e = F.col("absolute_error")
    return pair_errors(spark, data_dir).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(e).alias("mean_error"),
        F.percentile(e, F.lit(0.5)).alias("median_error"),
        F.percentile(e, F.lit(0.95)).alias("p95_error"),
        F.max(e).alias("max_error"),
    )


def minhash_tolerance_failures(spark: SparkSession, data_dir: str, tolerances: Sequence[float] = (0.02, 0.05, 0.10)) -> DataFrame:
    """Pairs whose MinHash error exceeds each tolerance, and their percentage."""
    rows = pair_errors(spark, data_dir).select("absolute_error", F.explode(F.array(*[F.lit(float(t)) for t in tolerances])).alias("tolerance"))
    agg = rows.groupBy("tolerance").agg(
        F.count_if(F.col("absolute_error") > F.col("tolerance")).alias("failures"), F.count(F.lit(1)).alias("pairs")
    )
    return agg.select("tolerance", "failures", F.try_divide(100.0 * F.col("failures"), F.col("pairs")).alias("percentage"))


def minhash_error_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and maximum MinHash error per label ('same', 'different')."""
    e = F.col("absolute_error")
    return pair_errors(spark, data_dir).where(F.col("label").isin("same", "different")).groupBy("label").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(e).alias("mean_error"),
        F.percentile(e, F.lit(0.5)).alias("median_error"), F.max(e).alias("max_error"),
    )


def worst_estimates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` labelled pairs with the largest MinHash error."""
    order = [F.desc("absolute_error"), F.asc("notice_id_a"), F.asc("notice_id_b")]
    return _ranked(pair_errors(spark, data_dir), order, k).select(
        "rank", "notice_id_a", "notice_id_b", "label", "exact_jaccard", "minhash_jaccard", "absolute_error"
    )


def banding_recall_sweep(spark: SparkSession, data_dir: str, splits: Sequence[tuple[int, int]] = BANDING_SPLITS) -> DataFrame:
    """Recall of labelled same pairs under several band x row splits of one signature."""
    feats = pair_feature_table(spark, data_dir, with_signature=True)
    same = labelled_pairs(spark, data_dir).where(F.col("label") == "same")
    rows = attach(same, feats, ["shingles_5", "signature"]).select(
        jaccard(F.col("shingles_5_a"), F.col("shingles_5_b")).alias("j"), "signature_a", "signature_b"
    )
    per_split = []
    for bands, r in splits:
        hit = _band_hit(bands, r)
        per_split.append(F.struct(F.lit(bands).alias("bands"), F.lit(r).alias("rows_per_band"), hit.alias("hit"),
                                  (1 - F.pow(1 - F.pow(F.col("j"), r), bands)).alias("p")))
    long = rows.select(F.explode(F.array(*per_split)).alias("s")).select("s.*")
    agg = long.groupBy("bands", "rows_per_band").agg(
        F.count(F.lit(1)).alias("same_pairs"), F.count_if("hit").alias("retrieved"), F.avg("p").alias("expected_recall")
    )
    # Splits with no same pairs still report a row.
    grid = spark.createDataFrame([(b, r) for b, r in splits], "bands int, rows_per_band int")
    return grid.join(agg, ["bands", "rows_per_band"], "left").select(
        "bands", "rows_per_band",
        F.coalesce("same_pairs", F.lit(0)).cast("bigint").alias("same_pairs"),
        F.coalesce("retrieved", F.lit(0)).cast("bigint").alias("retrieved"),
        F.coalesce(F.try_divide(F.col("retrieved"), F.col("same_pairs")), F.lit(0.0)).cast("double").alias("recall"),
        F.col("expected_recall").cast("double"),
    )


def _band_hit(bands: int, rows: int) -> Column:
    a, b = F.col("signature_a"), F.col("signature_b")
    return F.exists(F.sequence(F.lit(0), F.lit(bands - 1)), lambda k: F.slice(a, k * rows + 1, rows) == F.slice(b, k * rows + 1, rows))


# ---------------------------------------------------------------- LSH index and retrieval


def build_index(docs: DataFrame) -> DataFrame:
    """48 x 8 band memberships of every notice, materialised once (the index is read several times)."""
    return lsh.lsh_index(signed(shingled(docs, keep=())).select("notice_id", "signature")).checkpoint()


def index_of(features: DataFrame) -> DataFrame:
    """48 x 8 band memberships from stored signatures."""
    return lsh.lsh_index(features.select("notice_id", "signature"))


def index_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored index of this notices table with the current MinHash and banding settings."""
    fp = table_fingerprint(spark, data_dir, "notices")
    return f"{shared_root(spark)}/lsh_index/{fp}-{NUM_HASHES}h-{lsh.BANDS}x{lsh.ROWS_PER_BAND}-s{SEED}"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The memberships stored at ``path``; an index without any is a table without rows."""
    return spark.read.schema("band int, bucket_key string, notice_id string").parquet(path).select("band", "bucket_key", "notice_id")


def store_index(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the index of all notices and store it at ``path`` (replacing it); returns it read back."""
    lsh.write_index(index_of(notice_features(spark, data_dir)), path)
    write_marker(spark, f"{path}/_built")
    return read_index(spark, path)


def stored_groups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The signature-group form of the index and the notice-to-group map of the current notices, stored when first asked for."""
    path = f"{index_path(spark, data_dir)}-groups"
    if not marker_exists(spark, f"{path}/_built"):
        gindex, members = lsh.group_index(notice_features(spark, data_dir).select("notice_id", "signature"))
        lsh.write_index(gindex, f"{path}/index", placed=True)
        members.write.mode("overwrite").parquet(f"{path}/members")
        write_marker(spark, f"{path}/_built")
    gindex = spark.read.schema("band int, bucket_key string, group string, size bigint").parquet(f"{path}/index")
    return gindex.select("band", "bucket_key", "group", "size"), spark.read.parquet(f"{path}/members")


def stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every bucket, stored when first asked for."""
    path = f"{index_path(spark, data_dir)}-profile"
    if not marker_exists(spark, f"{path}/_built"):
        memberships = lsh.lsh_index(notice_features(spark, data_dir), keep=["portal_id"])
        profile(memberships).write.mode("overwrite").parquet(f"{path}/buckets")
        write_marker(spark, f"{path}/_built")
    return spark.read.parquet(f"{path}/buckets")


def probe_candidates(spark: SparkSession, data_dir: str, probes: DataFrame) -> DataFrame:
    """``(probe_id, candidate_id, min_size)`` over the stored index, via signature groups."""
    gindex, members = stored_groups(spark, data_dir)
    return lsh.group_candidates(gindex, members, probes)


def stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index of the current notices, built first if it does not exist yet.

    Index reports read this table instead of re-signing the corpus each time.
    """
    path = index_path(spark, data_dir)
    if not marker_exists(spark, f"{path}/_built"):
        return store_index(spark, data_dir, path)
    return read_index(spark, path)


def profile(members: DataFrame) -> DataFrame:
    """Size, dominant portal and its member count for every bucket; ``members`` are memberships with their ``portal_id``.

    Two aggregations: members per (bucket, portal), then per bucket the sum and
    the portal with the largest count (ties to the smallest portal_id). Nearly
    all buckets are small, so memberships are shuffled by bucket once, which
    serves both.
    """
    placed = members.select("band", "bucket_key", "portal_id").repartition("band", "bucket_key")
    per_portal = placed.groupBy("band", "bucket_key", "portal_id").agg(F.count(F.lit(1)).alias("c"))
    return per_portal.groupBy("band", "bucket_key").agg(
        F.sum("c").alias("size"), F.min(F.struct((-F.col("c")).alias("neg"), F.col("portal_id"))).alias("d")
    ).select("band", "bucket_key", "size", F.col("d.portal_id").alias("dominant_portal"), (-F.col("d.neg")).alias("dominant_portal_count"))


def hottest(profile_df: DataFrame, k: int = 20) -> DataFrame:
    order = [F.desc("size"), F.asc("band"), F.asc("bucket_key")]
    return _ranked(profile_df, order, k).select("rank", "band", "bucket_key", "size", "dominant_portal", "dominant_portal_count")


def lsh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the banded LSH index; also write bucket profile and hot bucket reports."""
    root = new_work_dir(spark, "lsh_reports")
    index = store_index(spark, data_dir, index_path(spark, data_dir))
    prof = stored_profile(spark, data_dir)
    write_report(prof, f"{root}/bucket_profile")
    write_report(hottest(prof), f"{root}/hot_buckets")
    return index


def _probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_pairs(spark, data_dir).select(F.col("notice_id_a").alias("probe_id")).distinct()


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other notice sharing at least one bucket with each probe (notice_id_a of labelled pairs)."""
    return probe_candidates(spark, data_dir, _probes(spark, data_dir)).select("probe_id", "candidate_id")


def lsh_candidates_capped(spark: SparkSession, data_dir: str, caps: Sequence[int] = BUCKET_CAPS) -> DataFrame:
    """LSH candidates per cap, skipping whole buckets larger than the cap."""
    gindex, members = stored_groups(spark, data_dir)
    within = gindex.where(F.col("size") <= max(caps))
    return lsh.capped_candidates(lsh.group_candidates(within, members, _probes(spark, data_dir)), caps)


def retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pair rows with true 5-shingle Jaccard and min shared bucket size (null: not a candidate).

    Also carries the probe's candidate count for no cap and for each bucket cap.
    Candidates are counted and looked up among groups of equal signatures, so
    they are never listed one by one. Shingles are compared before the other
    joins, so that they travel no further. The result is checkpointed: reports
    write it and return it.
    """
    pairs = labelled_pairs(spark, data_dir)
    gindex, members = stored_groups(spark, data_dir)
    probes = members.join(_probes(spark, data_dir), F.col("notice_id") == F.col("probe_id"), "left_semi")
    linked = lsh.linked_groups(gindex, probes.select("group").distinct()).checkpoint()
    counts = lsh.candidate_counts(linked, members, BUCKET_CAPS)
    rows = attach(pairs, pair_feature_table(spark, data_dir), ["shingles_5"]).select(
        "notice_id_a", "notice_id_b", "label", jaccard(F.col("shingles_5_a"), F.col("shingles_5_b")).alias("true_similarity")
    )
    group_of = lambda end: members.select(F.col("notice_id").alias(f"notice_id_{end}"), F.col("group").alias(f"group_{end}"))
    rows = rows.join(group_of("a"), "notice_id_a", "left").join(group_of("b"), "notice_id_b", "left")
    rows = rows.join(counts.withColumnRenamed("probe_group", "group_a"), "group_a", "left")
    link = linked.select(F.col("probe_group").alias("group_a"), F.col("group").alias("group_b"), "min_size")
    rows = rows.join(link, ["group_a", "group_b"], "left")
    return rows.select(
        "notice_id_a", "notice_id_b", "label", "true_similarity",
        F.when(F.col("notice_id_a") != F.col("notice_id_b"), F.col("min_size")).alias("min_size"),
        *[F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("none", *BUCKET_CAPS)],
    ).checkpoint()


def pair_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    r = retrieval(spark, data_dir)
    return r.select(
        "notice_id_a", "notice_id_b", "label", "true_similarity",
        F.col("min_size").isNotNull().alias("retrieved"), F.col("n_none").alias("candidate_count"),
    )


def lsh_pair_retrieval(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Per labelled pair: true similarity, whether LSH retrieves b from a, and a's candidate count."""
    result = pair_retrieval(spark, data_dir)
    write_report(result, report_path or new_work_dir(spark, "lsh_pair_retrieval"))
    return result


def lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall over labelled same pairs and candidate-count statistics over all pairs."""
    r = pair_retrieval(spark, data_dir)
    same = F.col("label") == "same"
    return r.agg(
        F.count_if(same).alias("same_pairs"),
        F.count_if(same & F.col("retrieved")).alias("same_retrieved"),
        F.avg("candidate_count").alias("mean_candidates"),
        F.percentile(F.col("candidate_count"), F.lit(0.5)).alias("median_candidates"),
        F.max("candidate_count").alias("max_candidates"),
    ).select(
        "same_pairs", "same_retrieved",
        F.coalesce(F.try_divide(F.col("same_retrieved"), F.col("same_pairs")), F.lit(0.0)).cast("double").alias("recall"),
        "mean_candidates", F.col("median_candidates").cast("double"), F.col("max_candidates").cast("bigint"),
    )


def _bin_label(i: int) -> str:
    hi = "1.01" if i == len(SURVIVAL_EDGES) - 1 else f"{SURVIVAL_EDGES[i + 1]:.1f}"
    return f"[{SURVIVAL_EDGES[i]:.1f}, {hi})"


def lsh_survival_curve(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Share of labelled pairs retrieved within each bin of true similarity; empty bins kept."""
    r = pair_retrieval(spark, data_dir)
    s = F.col("true_similarity")
    idx = None
    for i in reversed(range(len(SURVIVAL_EDGES))):
        cond = (s >= F.lit(SURVIVAL_EDGES[i])) & (s < F.lit(1.01)) if i == len(SURVIVAL_EDGES) - 1 else (s >= F.lit(SURVIVAL_EDGES[i]))
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    agg = r.where(idx.isNotNull()).groupBy(idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("retrieved").alias("survived"), F.avg("candidate_count").alias("mean_candidates")
    )
    # The ten bins are a fixed grid, so empty bins still get a row.
    bins = spark.createDataFrame([(i, _bin_label(i)) for i in range(len(SURVIVAL_EDGES))], "bin int, similarity_bin string")
    out = bins.join(agg, "bin", "left").select(
        "bin", "similarity_bin",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("survived", F.lit(0)).cast("bigint").alias("survived"),
        F.try_divide(F.col("survived"), F.col("pairs")).cast("double").alias("survival_probability"),
        F.col("mean_candidates").cast("double"),
    ).orderBy("bin").drop("bin")
    write_report(out, report_path or new_work_dir(spark, "lsh_survival_curve"))
    return out


def bucket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships, buckets and the mean, median, 95th percentile and largest bucket size."""
    sizes = stored_profile(spark, data_dir).select("size")
    return sizes.agg(
        F.sum("size").cast("bigint").alias("memberships"),
        F.count(F.lit(1)).alias("buckets"),
        F.percentile(F.col("size"), F.lit(0.5)).alias("median_size"),
        F.percentile(F.col("size"), F.lit(0.95)).alias("p95_size"),
        F.max("size").cast("bigint").alias("max_size"),
    ).select(
        "memberships", "buckets", F.try_divide(F.col("memberships"), F.col("buckets")).cast("double").alias("mean_size"),
        "median_size", "p95_size", "max_size",
    )


def bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and dominant portal of every LSH bucket."""
    return stored_profile(spark, data_dir)


def hot_buckets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest LSH buckets with their dominant portal."""
    return hottest(bucket_profile(spark, data_dir), k)


def candidate_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered candidate pairs implied by the buckets (once per band) against all-pairs comparison."""
    docs = notice_features(spark, data_dir)
    sizes = stored_profile(spark, data_dir).select("size")
    work = sizes.agg(F.sum(F.col("size") * (F.col("size") - 1)).cast("bigint").alias("candidate_work"))
    n = docs.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    both = work.unionByName(n, allowMissingColumns=True).agg(
        F.coalesce(F.sum("candidate_work"), F.lit(0)).cast("bigint").alias("candidate_work"), F.sum("n").cast("bigint").alias("n")
    )
    # One of n and n - 1 is even: halving it first keeps whole numbers exact and small.
    all_pairs = F.expr("IF(n % 2 = 0, (n DIV 2) * (n - 1), n * ((n - 1) DIV 2))")
    return both.select(
        "candidate_work",
        all_pairs.alias("all_pairs"),
        F.try_divide(F.col("candidate_work"), all_pairs).cast("double").alias("fraction_examined"),
        F.try_divide(F.col("candidate_work"), F.lit(float(lsh.BANDS)) * F.col("n") * (F.col("n") - 1)).cast("double").alias("fraction_like_for_like"),
        (all_pairs - F.col("candidate_work")).alias("avoided"),
    )


def bucket_cap_sweep(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Candidate work and same-pair recall with no cap and with each bucket cap, from the stored index."""
    r = retrieval(spark, data_dir)
    same = F.col("label") == "same"
    variants = [F.struct(F.lit("none").alias("bucket_cap"), F.col("n_none").alias("n"), F.col("min_size").isNotNull().alias("hit"))]
    variants += [
        F.struct(F.lit(str(c)).alias("bucket_cap"), F.col(f"n_{c}").alias("n"), F.coalesce(F.col("min_size") <= c, F.lit(False)).alias("hit"))
        for c in BUCKET_CAPS
    ]
    long = r.select("label", F.explode(F.array(*variants)).alias("v")).select("label", "v.*")
    agg = long.groupBy("bucket_cap").agg(
        F.sum("n").cast("bigint").alias("candidate_work"),
        F.count_if(same & F.col("hit")).alias("same_pairs_retrieved"),
        F.count_if(same).alias("same_pairs_total"),
        F.avg("n").alias("mean_candidates"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n DESC)").cast("bigint").alias("median_candidates"),
    )
    out = agg.select(
        "bucket_cap", "candidate_work", "same_pairs_retrieved", "same_pairs_total",
        F.coalesce(F.try_divide(F.col("same_pairs_retrieved"), F.col("same_pairs_total")), F.lit(0.0)).cast("double").alias("recall"),
        "mean_candidates", "median_candidates",
    )
    write_report(out, report_path or new_work_dir(spark, "bucket_cap_sweep"))
    return out


def append_memberships(index_path: str, new: DataFrame) -> DataFrame:
    """Append memberships not yet stored (anti join on all three columns); returns the rows appended.

    The new rows are materialised before the append, so the stored table is
    read before it changes; rerunning the same append inserts nothing. A small
    append reads only the row groups that may hold its notices.
    """
    stored = lsh.holding(read_index(new.sparkSession, index_path), "notice_id", new)
    fresh = new.select("band", "bucket_key", "notice_id").distinct().join(stored, ["band", "bucket_key", "notice_id"], "left_anti")
    staged = fresh.checkpoint()
    lsh.write_index(staged, index_path, mode="append")
    return staged


def append_index(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the index of notices published before ``cutoff``, then append the full index twice."""
    docs = notice_features(spark, data_dir)
    path = new_work_dir(spark, "lsh_index")
    lsh.write_index(index_of(docs.where(F.col("published_at") < F.lit(cutoff))), path)
    full = index_of(docs)
    rows = []
    for append in (1, 2):
        before = read_index(spark, path).count()
        inserted = append_memberships(path, full).count()
        after = read_index(spark, path).count()
        rows.append((append, before, inserted, after))
    return spark.createDataFrame(rows, "append int, before bigint, inserted bigint, after bigint")


def lookup(index_path: str, spark: SparkSession, band: int, bucket_key: str) -> DataFrame:
    """Members of one bucket: the band folder is pruned, the sorted key skips row groups."""
    return (
        spark.read.parquet(index_path)
        .where((F.col("band") == band) & (F.col("bucket_key") == bucket_key))
        .select(F.col("band").cast("int"), "bucket_key", "notice_id")
    )


def lookup_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the largest bucket, answered from the stored index by band and key."""
    docs = notice_features(spark, data_dir)
    stored_index(spark, data_dir)
    top = hottest(stored_profile(spark, data_dir), 1).select("band", "bucket_key").first()
    if top is None:
        return spark.createDataFrame([], "band int, bucket_key string, notice_id string, portal_id string")
    members = lookup(index_path(spark, data_dir), spark, top["band"], top["bucket_key"])
    return members.join(docs.select("notice_id", "portal_id"), "notice_id", "left").select("band", "bucket_key", "notice_id", "portal_id")


# ---------------------------------------------------------------- corpus-wide near-duplicates


def _shingle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return notice_features(spark, data_dir).select("notice_id", "shingles_5")


def exact_pairs(spark: SparkSession, data_dir: str, threshold: float = SAME_THRESHOLD) -> DataFrame:
    return similar_pairs(_shingle_sets(spark, data_dir), "notice_id", "shingles_5", threshold)


def exact_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every notice pair whose exact 5-shingle Jaccard reaches 0.5, found without sampling or blocking."""
    return exact_pairs(spark, data_dir).select("id_a", "id_b", "shared", F.col("jaccard").alias("jaccard_5"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = SAME_THRESHOLD) -> DataFrame:
    """LSH candidates of every notice, kept when exact 5-shingle Jaccard reaches the threshold.

    Equal shingle sets are collapsed first: they share every bucket, so one
    signature and one index entry per distinct set suffice, and pairs inside a
    group of equal sets are added back at the end.
    """
    features = notice_features(spark, data_dir)
    sets, members = distinct_sets(features.select("notice_id", "shingles_5"), "notice_id", "shingles_5")
    # Equal sets have equal signatures, so that of one notice stands for them all.
    chosen = members.groupBy("set_id").agg(F.min("notice_id").alias("notice_id"))
    index = lsh.lsh_index(features.select("notice_id", "signature").join(chosen, "notice_id"), "set_id")
    a = index.select("band", "bucket_key", F.col("set_id").alias("set_a"))
    b = index.select("band", "bucket_key", F.col("set_id").alias("set_b"))
    cand = a.join(b, ["band", "bucket_key"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    kept = verify(cand, sets, threshold)
    return expand_to_documents(kept, members, sets, "notice_id").select("id_a", "id_b", F.col("jaccard").alias("jaccard_5"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the exact similarity graph (Jaccard >= 0.5), two notices or more."""
    sets, members = distinct_sets(_shingle_sets(spark, data_dir), "notice_id", "shingles_5")
    set_pairs = verify(prefix_candidates(sets, SAME_THRESHOLD), sets, SAME_THRESHOLD)
    # Components over distinct sets: a notice joins its set's component; equal sets are linked.
    set_sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("m"), F.min("notice_id").alias("first_id"))
    comp = connected_components(set_pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst")))
    nodes = set_sizes.join(comp.select(F.col("node").alias("set_id"), "component"), "set_id", "left").select(
        "set_id", "m", "first_id", F.coalesce("component", "set_id").alias("component")
    )
    per_comp = nodes.groupBy("component").agg(F.sum("m").cast("bigint").alias("group_size"), F.min("first_id").alias("group_id"))
    grouped = nodes.join(per_comp, "component").where(F.col("group_size") >= 2)
    return members.join(grouped.select("set_id", "group_id", "group_size"), "set_id").select("notice_id", "group_id", "group_size")


def duplicate_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, portals and publication span of every near-duplicate cluster.

    A tender re-published over weeks and a portal's template filled in on one
    day both make clusters; their spans and portals tell them apart.
    """
    docs = notice_features(spark, data_dir).select("notice_id", "portal_id", "published_at")
    return docs.join(duplicate_groups(spark, data_dir), "notice_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.array_sort(F.collect_set("portal_id")).alias("portals"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    ).select(
        "group_id", "group_size", F.size("portals").cast("bigint").alias("portal_count"), "portals", "first_published_at", "last_published_at",
        ((F.unix_micros("last_published_at") - F.unix_micros("first_published_at")) / F.lit(86_400e6)).alias("span_days"),
    )


NOTICE_COLUMNS = ("notice_id", "portal_id", "published_at", "title", "body", "estimated_value", "closing_date")


def unique_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tender once: the earliest notice of each near-duplicate cluster, and where else it appeared.

    The earliest is found among identifiers and times alone, so the texts of
    the other notices are never grouped.
    """
    docs = distinct_rows(read_table(spark, data_dir, "notices"), "notice_id").select(*NOTICE_COLUMNS)
    groups = duplicate_groups(spark, data_dir).select("notice_id", "group_id")
    dated = notice_features(spark, data_dir).select("notice_id", "portal_id", "published_at").join(groups, "notice_id", "left")
    tenders = dated.groupBy(F.coalesce("group_id", "notice_id").alias("tender")).agg(
        F.min(F.struct("published_at", "notice_id"))["notice_id"].alias("notice_id"),
        F.count(F.lit(1)).alias("notice_count"),
        F.array_sort(F.collect_set("portal_id")).alias("portals"),
        F.max("published_at").alias("last_published_at"),
    )
    return docs.join(tenders.drop("tender"), "notice_id").select(*NOTICE_COLUMNS, "notice_count", "portals", "last_published_at")


def portal_duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portal: notices, and those with a near-duplicate on the same or on another portal.

    Worked out on distinct shingle sets and the portals that carry each, so the
    pairs within a group of copies are never listed. Notices without shingles
    resemble nothing.
    """
    features = notice_features(spark, data_dir)
    sets, members = distinct_sets(features.select("notice_id", "shingles_5"), "notice_id", "shingles_5")
    pairs = verify(prefix_candidates(sets, SAME_THRESHOLD), sets, SAME_THRESHOLD).select("set_a", "set_b").checkpoint()
    portals = features.select("notice_id", "portal_id")
    carried = members.join(portals, "notice_id").groupBy("set_id", "portal_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    both_ways = pairs.unionByName(pairs.select(F.col("set_b").alias("set_a"), F.col("set_a").alias("set_b")))
    near = both_ways.join(carried.select(F.col("set_id").alias("set_b"), "portal_id"), "set_b").select(
        F.col("set_a").alias("set_id"), "portal_id", F.lit(True).alias("near")
    ).distinct()
    reach = near.select("set_id", "portal_id").unionByName(carried.select("set_id", "portal_id")).groupBy("set_id").agg(
        F.min("portal_id").alias("first"), F.max("portal_id").alias("last")
    )
    found = carried.join(reach, "set_id").join(near, ["set_id", "portal_id"], "left")
    same = (F.col("n") > 1) | F.col("near").isNotNull()
    other = (F.col("first") != F.col("portal_id")) | (F.col("last") != F.col("portal_id"))
    rates = found.groupBy("portal_id").agg(
        F.sum(F.when(same, F.col("n")).otherwise(0)).alias("same"), F.sum(F.when(other, F.col("n")).otherwise(0)).alias("other")
    )
    return portals.groupBy("portal_id").agg(F.count(F.lit(1)).alias("notices")).join(rates, "portal_id", "left").select(
        "portal_id", "notices",
        F.coalesce("same", F.lit(0)).cast("bigint").alias("with_same_portal_duplicate"),
        F.coalesce("other", F.lit(0)).cast("bigint").alias("with_other_portal_duplicate"),
    )


def common_shingles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` 5-word shingles found in the most notices, with their portal spread."""
    docs = notice_features(spark, data_dir).select("portal_id", F.explode("shingles_5").alias("shingle"))
    per_portal = docs.groupBy("shingle", "portal_id").agg(F.count(F.lit(1)).alias("c"))
    per = per_portal.groupBy("shingle").agg(
        F.sum("c").cast("bigint").alias("notices"), F.count(F.lit(1)).alias("portals"), F.max("c").alias("top")
    )
    ranked = _ranked(per, [F.desc("notices"), F.asc("shingle")], k)
    return ranked.select("rank", "shingle", "notices", "portals", (F.col("top") / F.col("notices")).alias("top_portal_share"))


# ---------------------------------------------------------------- learned pair classifier

FOLDS = 5


def rare_word_overlap(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """``pairs`` (``notice_id_a, notice_id_b``) with ``overlap``: what share of its rarer words one notice has in common with the other.

    Every word weighs ln(notices / notices with the word), so boilerplate
    hardly counts; the share is taken of the notice with less weight, so text cut
    from or added to a copy does not lower it. 0 for notices under three words.
    """
    words = features.select("notice_id", F.array_distinct(F.split(F.array_join("shingles_3", " "), " ")).alias("words")).where(F.col("words")[0] != "")
    total = features.count()
    weights = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.log(F.lit(float(total)) / F.count(F.lit(1))).alias("weight"))
    known = features.select("notice_id").join(words, "notice_id", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    both = attach(pairs, known, ["words"])
    said = lambda side, words: both.select("notice_id_a", "notice_id_b", F.lit(side).alias("side"), F.explode(words).alias("word"))
    by_word = said(1, "words_a").unionByName(said(2, "words_b")).join(weights, "word").groupBy("notice_id_a", "notice_id_b", "word").agg(
        F.first("weight").alias("weight"), F.sum("side").alias("sides")
    )
    of = lambda *sides: F.sum(F.when(F.col("sides").isin(*sides), F.col("weight")).otherwise(0.0))
    found = by_word.groupBy("notice_id_a", "notice_id_b").agg(F.coalesce(F.try_divide(of(3), F.least(of(1, 3), of(2, 3))), F.lit(0.0)).alias("overlap"))
    return pairs.join(found, ["notice_id_a", "notice_id_b"], "left").withColumn("overlap", F.coalesce("overlap", F.lit(0.0)))


def fit_logistic(x: np.ndarray, rows: np.ndarray, positive: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of the logistic curve for counts of rows, and of positive ones, at each ``x``."""
    design = np.stack((x, np.ones_like(x)), 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (positive - rows * p) - ridge * beta
        curve = (design * (rows * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
    return float(beta[0]), float(beta[1])


def learned_pair_classifier(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Held-out same/different predictions, learned from how much of their rarer wording two notices share.

    Each row is scored by a curve fitted to the other ``folds - 1`` folds. The
    fold hashes the unordered pair, so a pair, its repeats and its reversal
    always fall in the same one. Only counts by fold and hundredth of overlap reach the driver.
    """
    lo, hi = F.least("notice_id_a", "notice_id_b"), F.greatest("notice_id_a", "notice_id_b")
    labelled = labelled_pairs(spark, data_dir).withColumns({"lo": lo, "hi": hi})
    pairs = labelled.select(F.col("lo").alias("notice_id_a"), F.col("hi").alias("notice_id_b")).distinct()
    overlap = rare_word_overlap(pairs, notice_features(spark, data_dir)).select(F.col("notice_id_a").alias("lo"), F.col("notice_id_b").alias("hi"), "overlap")
    data = labelled.join(overlap, ["lo", "hi"]).withColumn("fold", F.pmod(F.xxhash64("lo", "hi"), F.lit(folds)).cast("int")).checkpoint()
    counts = data.groupBy("fold", F.round("overlap", 2).alias("x")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == "same").alias("same"))
    fold, *columns = (np.array(c, float) for c in zip(*counts.collect())) if data.limit(1).count() else [np.zeros(0)] * 4
    curves = [fit_logistic(*(c[fold != k] for c in columns)) for k in range(folds)]
    slope, offset = (F.get(F.array(*[F.lit(curve[k]) for curve in curves]), F.col("fold")) for k in range(2))
    scored = data.select("notice_id_a", "notice_id_b", "label", (1 / (1 + F.exp(-(slope * F.col("overlap") + offset)))).alias("p_same"))
    return scored.withColumn("predicted", F.when(F.col("p_same") >= 0.5, F.lit("same")).otherwise(F.lit("different")))

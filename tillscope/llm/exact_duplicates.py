"""Exact deduplication by sorting contents: equal texts become neighbours in a range-partitioned sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.stored import stored
from tillscope.sources.tables import read_table

#: A text making up more than this share of all rows is spread over ``SALTS`` runs; so at most 2,000 texts can be.
HOT_SHARE = 1 / 2000
SALTS = 64
#: Leading characters that the sampled splitters compare; whole texts never reach the driver.
SPLIT_CHARS = 48


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; null counts as empty.

    Only runs that are not a single space already are matched, which gives the
    same result with far fewer replacements.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: the row of its text that stays, and how many rows share the text.

    Texts are equal when identical after ``normalised``; the smallest id stays
    (a null id loses to any other; repeated rows share an id, and one of them
    is ``kept``). Null texts equal empty ones. Columns of the result: ``id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row``, a
    struct of the columns named by ``keep``, so no name of ``docs`` can clash.

    Rows are range-partitioned by sampled splitters over the leading characters
    and a hash, sorted within each partition by the whole normalised text, and
    compared with their neighbours in full. A text held by many rows, found by
    counting hashes first, is cut into ``SALTS`` runs by a hash of the id, so it
    never meets in one task; its smallest id and size come from the counting.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.struct(*[F.col(c) for c in keep] or [F.lit(None).alias("none")]).alias("row"),
        normalised(F.col(text_col)).alias("text"),
    ).withColumn("digest", F.xxhash64("text"))
    counts = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("total"), F.min("id").alias("least"))
    floor = max(1000, int(docs.count() * HOT_SHARE))
    hot = stored(counts.where(F.col("total") > floor), "hot-texts")
    salt = F.when(F.col("total").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(SALTS))).otherwise(0)
    runs = texts.join(F.broadcast(hot), "digest", "left").select("*", salt.alias("salt"), F.substring("text", 1, SPLIT_CHARS).alias("head"))
    run = Window.partitionBy("head", "digest", "salt", "text")
    ordered = run.orderBy(F.col("id").asc_nulls_last())
    compared = runs.repartitionByRange("head", "digest", "salt").select(
        "id",
        "row",
        F.first("id").over(ordered).alias("run_id"),
        (F.row_number().over(ordered) == 1).alias("first"),
        F.coalesce("total", F.count(F.lit(1)).over(run)).alias("group_size"),
        F.sha2("text", 256).alias("text_sha256"),
        "least",
    )
    keep_id = F.coalesce("least", "run_id")
    kept = F.col("first") & F.col("run_id").eqNullSafe(keep_id)
    return compared.select("id", keep_id.alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256", "row")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    return exact_duplicates(docs, id_col, text_col, docs.columns).where("kept").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which document of equal text stays, and the size of its group."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )

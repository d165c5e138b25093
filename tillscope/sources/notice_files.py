"""Tender notices and labelled pairs delivered as CSV, with quoted text that runs over several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.tables import distinct_rows, read_table

NOTICE_TYPES = {
    "notice_id": "string", "portal_id": "string", "published_at": "timestamp", "title": "string", "body": "string",
    "estimated_value": "decimal(18,2)", "closing_date": "date",
}
PAIR_TYPES = {"notice_id_a": "string", "notice_id_b": "string", "label": "string"}


def read_quoted_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """CSV files with a header, text kept character for character; empty fields are null.

    Columns outside ``types`` stay text. The line separator is stated, as guessing it would alter line breaks inside
    quoted text.
    """
    text = spark.read.csv(
        path, header=True, enforceSchema=False, multiLine=True, quote='"', escape='"',
        lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
    )
    others = {c: "string" for c in text.columns if c not in types}
    return text.select(*[F.nullif(F.col(c), F.lit("")).cast(t).alias(c) for c, t in {**types, **others}.items()])


def load_notice_files(spark: SparkSession, notices: str, labelled_pairs: str, out_dir: str) -> DataFrame:
    """Load CSV shards into the tables ``notices`` and ``labelled_pairs`` below ``out_dir``; returns the notices.

    Notices repeated under one id are copies and count once; labelled pairs
    keep their repeats. ``out_dir`` then serves every notice report.
    """
    read_quoted_csv(spark, labelled_pairs, PAIR_TYPES).write.mode("overwrite").parquet(f"{out_dir}/labelled_pairs.parquet")
    distinct_rows(read_quoted_csv(spark, notices, NOTICE_TYPES), "notice_id").write.mode("overwrite").parquet(f"{out_dir}/notices.parquet")
    return read_table(spark, out_dir, "notices")

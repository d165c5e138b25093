"""Services for bidders over the notice corpus: facts in the text, changes between publications, and search.

Queries take ``(spark, data_dir)``; the building blocks above them take DataFrames.
"""

from __future__ import annotations

import collections
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructType

from tillscope.functions.facts import text_facts
from tillscope.functions.text import normalize, normalize_text
from tillscope.plans.notices import duplicate_groups, notices, unique_tenders
from tillscope.session import ship_package

SEARCHES = ("solar water pumps", "desilting of storm water drain", "supply of desktop computers")
#: How soon further occurrences of a word stop to count, and how much long notices are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def notice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference codes, amounts and dates in each notice's text, as columns to search, link and complete tenders by."""
    ship_package(spark)
    return notices(spark, data_dir).select("notice_id", text_facts(F.col("title"), F.col("body")).alias("f")).select("notice_id", "f.*")


# ---------------------------------------------------------------- re-publications


def with_previous(rows: DataFrame, group: str, order: Sequence[str], id_col: str) -> DataFrame:
    """``group``, ``id_col`` and ``previous_id``, the row before it in its group; a group's first row is left out.

    All rows are sorted over the cluster, so that a very large group is spread
    over many tasks. A part's first row of a group then follows the last one
    that an earlier part has of it.
    """
    parts = rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = F.lag(id_col).over(Window.partitionBy(group, "_part").orderBy(*order))
    last = parts.groupBy(group, "_part").agg(F.max_by(id_col, F.struct(*order)).alias("_last"))
    before = last.select(group, "_part", F.lag("_last").over(Window.partitionBy(group).orderBy("_part")).alias("_before"))
    found = parts.withColumn("_inside", inside).join(before, [group, "_part"])
    return found.select(group, id_col, F.coalesce("_inside", "_before").alias("previous_id")).where("previous_id IS NOT NULL")


CHANGES_TYPE = StructType().add("words_added", ArrayType(StringType())).add("words_removed", ArrayType(StringType()))


@pandas_udf(CHANGES_TYPE)
def word_changes(before: pd.Series, after: pd.Series) -> pd.DataFrame:
    """Words that the second text has more often than the first, and less often, each repeated by the difference."""
    counts = [(collections.Counter(a.split()), collections.Counter(b.split())) for a, b in zip(before, after)]
    return pd.DataFrame({"words_added": [sorted((b - a).elements()) for a, b in counts], "words_removed": [sorted((a - b).elements()) for a, b in counts]})


def republication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-publication of a tender changed against the notice before it: wording, value and closing date."""
    ship_package(spark)
    grouped = notices(spark, data_dir).join(duplicate_groups(spark, data_dir).select("notice_id", "group_id"), "notice_id")
    # Checkpointed: three steps read the normalised texts.
    texts = grouped.select(
        "notice_id", "group_id", "published_at", "estimated_value", "closing_date", normalize_text(F.col("title"), F.col("body")).alias("words")
    ).checkpoint()
    steps = with_previous(texts.select("group_id", "published_at", "notice_id"), "group_id", ["published_at", "notice_id"], "notice_id")
    now = texts.select("notice_id", F.col("estimated_value").alias("value"), F.col("closing_date").alias("closing"), F.col("words").alias("after"))
    earlier = texts.select(
        F.col("notice_id").alias("previous_id"), F.col("estimated_value").alias("previous_value"),
        F.col("closing_date").alias("previous_closing"), F.col("words").alias("before"),
    )
    pairs = steps.join(now, "notice_id").join(earlier, "previous_id").withColumn("changes", word_changes(F.col("before"), F.col("after")))
    return pairs.select("notice_id", "previous_id", "previous_value", "value", "previous_closing", "closing", "changes.words_added", "changes.words_removed")


# ---------------------------------------------------------------- search


def best_matches(docs: DataFrame, searches: Sequence[str], top: int = 20) -> DataFrame:
    """The ``top`` notices for each search by BM25; ``docs`` has ``notice_id, title, normalized_text``.

    One pass counts the words searched for in every notice. What the scores
    need of the whole corpus is one row of totals.
    """
    asked = {search: list(dict.fromkeys(normalize(search, None).split())) for search in searches}
    terms = sorted({term for words in asked.values() for term in words})
    split = docs.select("notice_id", "title", F.filter(F.split("normalized_text", " "), lambda w: w != "").alias("words"))
    times = lambda term: F.size(F.filter("words", lambda w: w == term))
    counted = split.select("notice_id", "title", F.size("words").alias("n"), *[times(t).alias(f"f{k}") for k, t in enumerate(terms)]).checkpoint()
    totals = counted.agg(F.count(F.lit(1)), F.avg("n"), *[F.count_if(F.col(f"f{k}") > 0) for k in range(len(terms))]).first()
    size, mean, having = totals[0], totals[1] or 1.0, totals[2:]
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n") / F.lit(mean))

    def part(term: str) -> Column:
        k = terms.index(term)
        rarity = F.log(F.lit(1 + (size - having[k] + 0.5) / (having[k] + 0.5)))
        return rarity * (SATURATION + 1) * F.col(f"f{k}") / (F.col(f"f{k}") + held_back)

    scores = [F.struct(F.lit(search).alias("search"), F.round(sum((part(w) for w in words), F.lit(0.0)), 6).alias("score"),
                       F.greatest(*[F.col(f"f{terms.index(w)}") for w in words], F.lit(0), F.lit(0)).alias("hits")) for search, words in asked.items()]
    scored = counted.select("notice_id", "title", F.explode(F.array(*scores)).alias("s")).where("s.hits > 0").select("notice_id", "title", "s.search", "s.score")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "notice_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("search", "rank", "notice_id", "title", "score")


def search_tenders(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The tenders that best match what a bidder searches for, each tender once, best match first."""
    ship_package(spark)
    tenders = unique_tenders(spark, data_dir)
    return best_matches(tenders.select("notice_id", "title", normalize_text(F.col("title"), F.col("body")).alias("normalized_text")), searches)

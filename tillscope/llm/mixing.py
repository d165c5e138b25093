"""Mix the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.stored import stored
from tillscope.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most this many times.
MAX_REPEATS = 3
#: Hash seeds tried for each source; the one whose draw comes nearest the target is used.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Words of a text (null: 0), split at white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    All targets together make the size of the corpus, in proportion to the
    weights; none exceeds ``max_repeats`` times its source, and what such a
    source cannot take goes to the others by weight. That is a water level: the
    sources fill up in the order of their limit per weight, so the number of
    full ones follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = totals.select("source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")).alias("weight"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = weighed.select("*", limit.alias("limit"), level.alias("level"), F.row_number().over(filling).alias("turn"))
    # The first source that stays below its limit sets the level for itself and all after it.
    first_open = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("turn", "level"))).over(everything)
    return levels.select(
        "source", "source_size", F.least("limit", F.coalesce(first_open["level"] * F.col("weight"), F.col("limit"))).alias("target")
    )


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by the document's key and the seed."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    whole = F.floor(rate)
    return (whole + (_draw(key, seed) < rate - whole).cast("long")).cast("long")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many copies of each document the mix takes.

    Columns: ``id``, ``size`` (words), ``source_size``, ``target`` (both of the
    document's source), ``copies`` and ``row``, a struct of the columns named by
    ``keep``. With rate = target / source size, a document is taken floor(rate)
    times, and once more if a hash of its id and a seed falls below the
    fraction; reruns give the same mix. Each source uses, of ``SEEDS`` seeds,
    the one whose total comes nearest its target, which matters for sources of
    few documents. Null sources form a source of their own; documents without
    words, and sources made of them, are taken 0 times. Rows of equal id are
    taken equally often.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    rates = stored(source_targets(totals, weights, max_repeats).select("*", rate.alias("rate")), "rates")
    same_source = F.col("s.source").eqNullSafe(F.col("r.source"))
    tried = sizes.alias("s").join(rates.alias("r"), same_source).select(
        "r.source", "target", "rate", "id", "size", F.explode(F.sequence(F.lit(1), F.lit(SEEDS))).alias("seed")
    )
    drawn = tried.groupBy("source", "target", "seed").agg(F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.col("seed"))).alias("taken"))
    seeds = drawn.groupBy("source").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))["seed"].alias("seed"))
    plan = stored(
        rates.alias("s").join(seeds.alias("r"), same_source).select("s.source", "source_size", "target", "rate", "seed"), "mixing-plan"
    )
    if keep:
        rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.struct(*keep).alias("row"))
    else:
        rows = sizes.withColumn("row", F.struct(F.lit(None).alias("none")))
    copies = F.when(F.col("size") > 0, _copies(F.col("rate"), F.col("id"), F.col("seed"))).otherwise(0)
    return rows.alias("s").join(plan.alias("r"), same_source, "left").select("id", "size", "source_size", "target", copies.alias("copies"), "row")


def emit_mix(docs: DataFrame, **settings: object) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``mix_sources`` says, all columns unchanged."""
    taken = mix_sources(docs, keep=docs.columns, **settings).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes of it."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )

"""Point-in-time joins against effective-dated master data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest table, in rows and in bytes of its values as text, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20
# Versions of one key from which a fact row no longer tries them all.
CROWDED_VERSIONS = 64


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows. Beyond the bounds the frame
    is returned unmarked and Spark plans a shuffle join (AQE may still convert
    it at runtime from measured sizes).
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def _binned(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], at: str, valid_from: str, valid_to: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_bin``, equal wherever a fact row's date lies within a version.

    Time is cut into bins as long as the key's versions are on average, so a
    version covers few bins and a bin few versions. Nothing starts after the
    key's last start, so bins end there, however long the open versions last.
    """
    keys = [d for _, d in on]
    day = lambda c: F.unix_date(F.col(c).cast("date"))
    last = F.max(day(valid_from))
    spans = dim.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(last.alias("_last"), F.count(F.lit(1)).alias("_n"), F.min(day(valid_from)).alias("_first"))
    # The last start minus the first one is about what the versions but the last cover, one after another.
    spans = bounded_broadcast(spans.select(*[f"_{k}" for k in keys], "_last", F.ceil((F.col("_last") - F.col("_first") + 1) / F.col("_n")).alias("_width")))
    bin_of = lambda days: F.floor(F.least(days, F.col("_last")) / F.col("_width"))
    helpers = [f"_{k}" for k in keys] + ["_last", "_width"]
    of_fact = fact.join(spans, [fact[f] == spans[f"_{d}"] for f, d in on], "left").withColumn("_bin", bin_of(day(at)))
    covered = F.sequence(bin_of(day(valid_from)), F.greatest(bin_of(day(valid_from)), bin_of(day(valid_to))))
    of_dim = dim.join(spans, [dim[d] == spans[f"_{d}"] for _, d in on]).withColumn("_covered", F.explode(covered))
    return of_fact.drop(*helpers), of_dim.drop(*helpers)


def temporal_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    at: str,
    valid_from: str,
    valid_to: str,
    how: str = "inner",
    broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join each fact row to the dimension rows valid on ``fact[at]``, a date.

    ``on`` lists (fact column, dimension column) equality pairs; validity is
    the closed interval ``[valid_from, valid_to]``. The equality drives a hash
    join and the interval is its residual condition. Where a key has very many
    versions, the hash join is on bins of time too, so a fact row only meets
    versions near its date. Overlapping versions return one row per match; with
    ``how="left"`` an unmatched fact row appears once with null dimension columns.
    """
    most = dim.groupBy(*[d for _, d in on]).count().agg(F.max("count")).first()[0] or 0
    f, d = _binned(fact, dim, on, at, valid_from, valid_to) if most > CROWDED_VERSIONS else (fact, dim)
    d = bounded_broadcast(d, broadcast_rows) if broadcast_rows else d
    cond = f[at].between(d[valid_from], d[valid_to])
    for fact_col, dim_col in on:
        cond = cond & (f[fact_col] == d[dim_col])
    if most > CROWDED_VERSIONS:
        cond = cond & (f["_bin"] == d["_covered"])
    return f.join(d, cond, how).drop("_bin", "_covered")


def one_version_at_a_time(dim: DataFrame, key: str, valid_from: str, valid_to: str, best: Column) -> DataFrame:
    """Versions of each key cut into spans that never overlap: ``key, valid_from, valid_to, best``.

    Where several versions hold on a day, ``best`` is the largest of theirs, so
    a point-in-time join with the result never repeats a row. The work grows
    with the versions alone, however many rows are joined to them later.
    """
    held = dim.select(F.col(key).alias("_key"), valid_from, valid_to, best.alias("best")).where(F.col(valid_from) <= F.col(valid_to))
    cuts = held.select(F.col("_key").alias(key), F.explode(F.array(F.col(valid_from), F.date_add(valid_to, 1))).alias("_since")).distinct()
    until = F.date_sub(F.lead("_since").over(Window.partitionBy(key).orderBy("_since")), 1)
    # The last cut of a key lies behind all its versions, so only spans without any version have no end.
    spans = temporal_join(cuts.withColumn("_until", until), held, [(key, "_key")], "_since", valid_from, valid_to)
    found = spans.groupBy(key, "_since").agg(F.first("_until").alias(valid_to), F.max("best").alias("best"))
    return found.withColumnRenamed("_since", valid_from).checkpoint()

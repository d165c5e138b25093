"""Keep-first de-duplication of sales lines across originals and resends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("store_id", "bill_no", "line_no")
SOURCE_ORDER = ("file_name", "line_number")


def keep_first(df: DataFrame, keys: Sequence[str] = LINE_KEY, order: Sequence[str] = SOURCE_ORDER, placed: Sequence[str] = ()) -> DataFrame:
    """One row per key: the copy that sorts first by ``order`` (file name, then position).

    File names sort original < ``__R1`` < ``__R2``, so an original always wins
    over its resends and a resend can only add lines that were missing.
    Null key parts group together. The minimum is taken over a struct led by
    the ordering columns, which Spark aggregates in sorted order. Nearly every
    line is there once, so sorting them before the shuffle as well would only
    write whole inputs to disk; lines are shuffled by key first and sorted once,
    by a hash of the key, which compares faster than its texts.
    ``placed`` names columns, the same for all copies of a key, by which the
    rows were shuffled already.
    """
    rest = [c for c in df.columns if c not in keys and c not in order and c not in placed]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    near = df if placed else df.repartition(*keys)
    return near.groupBy(F.xxhash64(*keys).alias("_hash"), *dict.fromkeys([*keys, *placed])).agg(first).select(*keys, "_first.*")

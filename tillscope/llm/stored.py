"""Intermediate tables in the cluster's shared folder, and joins that need few rows of a large table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.session import new_work_dir

#: Bits of the filter of ``rows_of``: one megabyte, whatever the size of the tables.
FILTER_BITS = 1 << 23


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it read back.

    Cuts lineage in a way that survives lost executors, and gives Spark the
    table's true size: later joins broadcast it only when it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``wanted``, so that a join with it shuffles little.

    Keys are marked in a filter of fixed size. Some other rows pass it too, the
    more the more keys are wanted, so the join is still needed.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    words = wanted.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS int))")).alias("bits"))
    marks = np.zeros(FILTER_BITS // 64, np.uint64)
    found = words.toArrow()
    marks[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    shared = df.sparkSession.sparkContext.broadcast(marks)

    @F.arrow_udf("boolean")
    def marked(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        return pa.array((shared.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool))

    return df.where(marked(place))

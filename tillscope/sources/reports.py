"""Report sinks: result tables written as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; array columns are written as space-separated text."""
    cols = [
        F.array_join(F.col(f.name).cast("array<string>"), " ").alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)

"""Conform raw till export lines to the sales line schema.

The input is one row per physical line of an export file:
``file_name, landed_at, line_number, line_text``. Line 1 of every file is its
header. Files come in three dialects (comma, semicolon with aliased column
names, and comma with a byte-order mark and reordered columns), so columns are
bound by header name per file rather than by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.sales import decimal_or_null, int_or_null, parse_ts, strip_ws
from tillscope.operators.temporal import bounded_broadcast
from tillscope.session import spread_if_narrow

# Files whose header rows are shipped whole to every task; beyond this the
# header table is joined to the lines with a shuffle on file_name.
HEADER_BROADCAST_ROWS = 1_000_000

# Header names used by some tills, mapped to the canonical column names.
HEADER_ALIASES = {
    "item_code": "product_code",
    "quantity": "qty",
    "rate": "unit_price",
    "type": "line_type",
    "txn_time": "ts",
}

# Columns every export must carry (after aliasing), in schema order.
REQUIRED_COLUMNS = ("bill_no", "line_no", "product_code", "qty", "unit_price", "line_type", "ts")

# Store and business date are encoded in the file name only.
FILE_NAME_PATTERN = r"SALES_(S\d{2})_(\d{8})"

PARSED_COLUMNS = (
    "file_name", "line_number", "store_id", "business_date", "bill_no", "line_no",
    "product_code", "qty", "unit_price", "line_type", "ts",
)


def without_cr(text: Column) -> Column:
    """A line without its trailing CRs; most have none, and are not searched for where these start."""
    return F.when(text.contains("\r"), F.regexp_replace(text, "\r+$", "")).otherwise(text)


def clean_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop trailing CRs, the leading byte-order mark of line 1, and empty lines after it."""
    text = without_cr(F.col("line_text"))
    text = F.when(F.col("line_number") == 1, F.regexp_replace(text, "^\\uFEFF", "")).otherwise(text)
    return (
        raw.select("file_name", "line_number", text.alias("line_text"), *keep)
        .where((F.col("line_text") != "") | (F.col("line_number") == 1))
    )


def name_parts(file_name: Column) -> tuple[Column, Column]:
    """(store_id, business_date) taken from the file name; null when it does not match."""
    store = F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)
    day = F.regexp_extract(file_name, FILE_NAME_PATTERN, 2)
    return F.nullif(store, F.lit("")), F.try_to_date(F.nullif(day, F.lit("")), "yyyyMMdd")


def _split(text: Column, sep: Column) -> Column:
    return F.when(sep == ",", F.split(text, ",", -1)).otherwise(F.split(text, ";", -1))


def _canonical_name(raw: Column) -> Column:
    name = strip_ws(raw)
    out = None
    for alias, canonical in HEADER_ALIASES.items():
        out = (F.when if out is None else out.when)(name == alias, F.lit(canonical))
    return out.otherwise(name)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: separator, 1-based position of each required column, name parts.

    An empty line 1 has no columns. A bad file name or a missing required column raises an error as soon as
    any line of that file is read, so a run over bad input fails instead of
    loading partial data.
    """
    header = F.col("line_text")
    sep = F.when(header.contains(","), F.lit(",")).otherwise(F.lit(";"))
    names = F.transform(_split(header, sep), _canonical_name)
    store, day = name_parts(F.col("file_name"))
    heads = lines.where(F.col("line_number") == 1).select(
        "file_name", sep.alias("sep"), names.alias("names"), store.alias("store_id"), day.alias("business_date")
    )
    problems = F.concat_ws(
        "; ",
        F.when(F.col("store_id").isNull() | F.col("business_date").isNull(), F.lit("file name does not match")),
        *[
            F.when(F.array_position("names", c) == 0, F.lit(f"missing column {c}"))
            for c in REQUIRED_COLUMNS
        ],
    )
    guard = F.when(problems != "", F.raise_error(F.concat(F.lit("invalid export file "), "file_name", F.lit(": "), problems)))
    return heads.select(
        "file_name",
        F.coalesce(guard.cast("string"), F.col("sep")).alias("sep"),
        F.coalesce(guard.cast("string"), F.col("store_id")).alias("store_id"),
        F.coalesce(guard.cast("date"), F.col("business_date")).alias("business_date"),
        *[F.array_position("names", c).cast("int").alias(f"pos_{c}") for c in REQUIRED_COLUMNS],
    )


def typed_lines(lines: DataFrame, field: Callable[[str], Column], keep: Sequence[str] = ()) -> DataFrame:
    """Sales lines with their final types; ``field`` gives the text of a required column.

    Bad numbers and timestamps become null and the row stays. Times are
    trimmed in a step of their own, as their text is looked at repeatedly.
    """
    fields = [field(c).alias(c) for c in REQUIRED_COLUMNS if c != "ts"]
    texts = lines.select("file_name", "line_number", "store_id", "business_date", *fields, strip_ws(field("ts")).alias("ts"), *keep)
    return texts.select(
        "file_name",
        F.col("line_number").cast("int").alias("line_number"),
        "store_id",
        "business_date",
        "bill_no",
        int_or_null(F.col("line_no")).alias("line_no"),
        strip_ws(F.col("product_code")).alias("product_code"),
        decimal_or_null(F.col("qty"), 12, 3).alias("qty"),
        decimal_or_null(F.col("unit_price"), 12, 2).alias("unit_price"),
        F.upper(strip_ws(F.col("line_type"))).alias("line_type"),
        parse_ts(F.col("ts")).alias("ts"),
        *keep,
    )


def parse_exports(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every data line of every file, typed, with its file and line number (and the ``keep`` columns of ``raw``).

    Repeated lines are kept; de-duplication is a separate step. Header and
    empty lines are excluded. A file whose header is missing fails the run.
    """
    # Checkpointed, as both the check of their number and the join read them.
    heads = bounded_broadcast(file_headers(clean_lines(raw)).checkpoint(), HEADER_BROADCAST_ROWS)
    data = clean_lines(spread_if_narrow(raw), keep).where(F.col("line_number") > 1)
    no_header = F.raise_error(F.concat(F.lit("invalid export file "), "file_name", F.lit(": no header line")))
    joined = data.join(heads, "file_name", "left").withColumn("sep", F.coalesce("sep", no_header.cast("string")))
    # Split in a step of its own: every field comes from the same array.
    split = joined.withColumn("fields", _split(F.col("line_text"), F.col("sep")))
    return typed_lines(split, lambda name: F.get("fields", F.col(f"pos_{name}") - 1), keep)

"""Checks of single bills and goods: damaged lines and bills, prices above the legal maximum, discounts by category.

Functions named after a report take ``(spark, data_dir)``; those above them
take DataFrames, the curated sales lines among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.sales import line_revenue
from tillscope.operators.dedup import LINE_KEY
from tillscope.operators.temporal import one_version_at_a_time, temporal_join
from tillscope.plans.sales import SALE_PRODUCT_TYPES, curated_lines, curated_path, published_root, read_stored
from tillscope.sources.exports import parse_exports
from tillscope.sources.tables import read_table
from tillscope.sources.versions import publish_tables

BILL = ("store_id", "business_date", "bill_no")
#: Columns of a line that may hold text which is no number or time.
READ_COLUMNS = ("line_no", "qty", "unit_price", "ts")


def has_bill() -> Column:
    """Whether a line names its bill."""
    return F.coalesce(F.col("bill_no") != "", F.lit(False))


def amount(*types: str) -> Column:
    """Exact qty x price summed over the lines of the given types; null factors add nothing."""
    return F.coalesce(F.sum(line_revenue(F.col("qty"), F.col("unit_price"), F.col("line_type"), types)), F.lit(0)).cast("decimal(38,5)")


# ---------------------------------------------------------------- damage


def unreadable_lines(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Export lines with values that could not be read, and the file of a copy that has them.

    ``kept`` holds the curated lines with the source of each. A damaged line
    that was kept is damaged there too, so only such lines are looked up.
    """
    any_null = F.greatest(*[F.col(c).isNull() for c in READ_COLUMNS])
    lines = parse_exports(raw.withColumn("stored_text", F.col("line_text")), ["stored_text"])
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in READ_COLUMNS]))
    # Checkpointed: few lines are damaged, and both joins below read them.
    damaged = lines.where(any_null).select("file_name", "line_number", "stored_text", names.alias("unreadable"), *LINE_KEY).checkpoint()

    wanted = damaged.select(*LINE_KEY, "unreadable").distinct()
    readable = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in READ_COLUMNS]))
    copies = lines.select(*LINE_KEY, "file_name", "line_number", readable.alias("readable")).join(wanted, [*LINE_KEY])
    whole = copies.where(F.size(F.array_except("unreadable", "readable")) == 0)
    repairs = whole.groupBy(*LINE_KEY, "unreadable").agg(F.min(F.struct("file_name", "line_number")).alias("repair"))

    of_kept = kept.where(any_null).select("file_name", "line_number", F.lit(True).alias("kept"))
    found = damaged.join(repairs, [*LINE_KEY, "unreadable"], "left").join(of_kept, ["file_name", "line_number"], "left")
    return found.select(
        "file_name", "line_number", F.col("stored_text").alias("line_text"), "unreadable",
        F.coalesce("kept", F.lit(False)).alias("kept"), F.col("repair.file_name").alias("repair_file"),
    )


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export lines that stores have to send again, in a table of their own, and return it."""
    raw, kept = read_table(spark, data_dir, "till_exports"), read_stored(spark, curated_path(spark, data_dir))
    version = publish_tables(spark, published_root(spark, data_dir, "quarantine"), {"export_lines": unreadable_lines(raw, kept)})
    return spark.read.parquet(f"{version.folder}/export_lines")


def bills_with_damage(curated: DataFrame) -> DataFrame:
    """Bills that lack lines or values, or were paid with less than their goods and tax cost.

    Curated lines have one row for each line number of a bill, so counting them
    tells how many are missing.
    """
    bills = curated.where(has_bill()).groupBy(*BILL).agg(
        amount("SALE", "RETURN", "DISCOUNT", "VOID").alias("goods"),
        amount("TAX").alias("tax"),
        amount("TENDER").alias("tendered"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") > 0)).alias("missing_lines"),
        F.count_if(F.col("line_no").isNull() | F.col("qty").isNull() | F.col("unit_price").isNull()).alias("unreadable_lines"),
    )
    difference = (F.col("tendered") - F.col("goods") - F.col("tax")).cast("decimal(38,5)")
    checked = bills.select(*BILL, "goods", "tax", "tendered", difference.alias("difference"), "missing_lines", "unreadable_lines")
    return checked.where("missing_lines > 0 OR unreadable_lines > 0 OR difference <= -0.01")


def damaged_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills that lost lines or values between till and curated table."""
    return bills_with_damage(curated_lines(spark, data_dir))


# ---------------------------------------------------------------- prices and discounts


def overcharges(curated: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Goods of a bill sold above the maximum retail price of their day, less what was cancelled or returned on it."""
    lines = curated.where(has_bill() & F.col("line_type").isin(*SALE_PRODUCT_TYPES))
    goods = lines.groupBy(*BILL, "product_code", "unit_price").agg(F.sum("qty").alias("qty")).where("qty > 0")
    revisions = products.join(prices, "product_sk").select(
        F.col("product_code").alias("code"), "mrp",
        F.greatest("valid_from", "effective_from").alias("since"), F.least("valid_to", "effective_to").alias("until"),
    )
    limits = one_version_at_a_time(revisions, "code", "since", "until", F.col("mrp"))
    sold = temporal_join(goods, limits, [("product_code", "code")], "business_date", "since", "until")
    return sold.where(F.col("unit_price") > F.col("best")).select(
        *BILL, "product_code", "unit_price", F.col("qty").cast("decimal(38,3)").alias("qty"), F.col("best").alias("mrp"),
        (F.col("qty") * (F.col("unit_price") - F.col("best"))).cast("decimal(38,5)").alias("overcharge"),
    )


def overcharged_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods sold above the maximum retail price in force that day, and what customers overpaid."""
    return overcharges(curated_lines(spark, data_dir), read_table(spark, data_dir, "products"), read_table(spark, data_dir, "price_revisions"))


def category_net(curated: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue of each store, month and category, with every bill's discounts spread over its goods.

    A discount stays whole, without a category, when its bill has no number or
    its goods come to nothing. Lines are summed by bill and category first, so
    lines without a bill number never meet in one task.
    """
    newest = F.struct("valid_from", "product_sk", "category_id")
    versions = one_version_at_a_time(products.withColumnRenamed("product_code", "code"), "code", "valid_from", "valid_to", newest)
    is_goods = F.col("line_type").isin(*SALE_PRODUCT_TYPES)
    lines = curated.where(is_goods | (F.col("line_type") == "DISCOUNT"))
    lines = temporal_join(lines, versions, [("product_code", "code")], "business_date", "valid_from", "valid_to", how="left")
    parts = lines.groupBy(*BILL, F.when(is_goods, F.col("best.category_id")).alias("category_id")).agg(
        amount(*SALE_PRODUCT_TYPES).alias("gross"), amount("DISCOUNT").alias("off"),
        F.count_if(is_goods).alias("goods"), F.count_if(~is_goods).alias("discounts"),
    )
    bill = Window.partitionBy(*BILL)
    parts = parts.withColumns({"bill_gross": F.sum("gross").over(bill), "bill_off": F.sum("off").over(bill)})
    spread = has_bill() & (F.col("bill_gross") > 0)
    share = F.col("bill_off").cast("double") * F.col("gross").cast("double") / F.col("bill_gross").cast("double")
    # Summed as decimals, so that the order of the rows makes no difference.
    shares = parts.withColumn("discount", F.when(spread, share.cast("decimal(38,12)")).otherwise(F.col("off").cast("decimal(38,12)")))
    shares = shares.where((F.col("goods") > 0) | (~spread & (F.col("discounts") > 0)))
    named = shares.join(categories.select("category_id", "category_name"), "category_id", "left")
    totals = named.groupBy("store_id", F.year("business_date").alias("year"), F.month("business_date").alias("month"), "category_name").agg(
        F.sum("gross").cast("decimal(38,5)").alias("gross_revenue"), F.sum("discount").alias("discount")
    )
    return totals.select(
        "store_id", "year", "month", "category_name", "gross_revenue",
        F.round(F.col("discount").cast("double"), 6).alias("discount"),
        F.round((F.col("gross_revenue") + F.col("discount")).cast("double"), 6).alias("net_revenue"),
    )


def net_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by store, month and category after bill discounts, which adds up to the store's net revenue."""
    return category_net(curated_lines(spark, data_dir), read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_categories"))

"""Estimates for days on which a store delivered no export file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.sales import line_revenue, money
from tillscope.plans.sales import covered_days, curated_lines
from tillscope.sources.tables import read_table

#: With so many known days, a store's own median counts as much as that of the other stores.
TRUSTED_DAYS = 10


def median(values: Column) -> Column:
    """Median of a sorted array; null if it is empty."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def median_without(values: Column, value: Column) -> Column:
    """Median of a sorted array with one occurrence of ``value`` taken out; null if nothing is left."""
    left = F.size(values) - 1

    def at(place: Column) -> Column:
        # From the value taken out onwards, all others move up by one.
        place = place.cast("int")
        return F.when(F.get(values, place) >= value, F.get(values, place + 1)).otherwise(F.get(values, place))

    return F.when(left > 0, (at(F.floor((left - 1) / 2)) + at(F.floor(left / 2))) / 2)


def daily_estimates(curated: DataFrame, files: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue of every expected store-day, null without a file, and what was to be expected of it.

    That is the median of the store's other days, drawn towards the usual day
    of the other stores as long as few days are known. Medians, since a few
    days sell several times as much as most. A day's own lines never enter its
    estimate. Arrays hold one number for each day of a store, or each store.
    """
    covered, expected = covered_days(files, stores)
    days = expected.select("store_id", F.explode(F.sequence("since", "until")).alias("day"))
    amount = line_revenue(F.col("qty"), F.col("unit_price"), F.col("line_type"))
    sold = curated.groupBy("store_id", F.col("business_date").alias("day")).agg(F.sum(amount).alias("sold"))
    known = covered.join(sold, ["store_id", "day"], "left").select("store_id", "day", money(F.coalesce("sold", F.lit(0))).alias("revenue"))
    # Checkpointed, as three steps read it; it has one row a store and day.
    days = days.join(known, ["store_id", "day"], "left").withColumn("x", F.col("revenue").cast("double")).checkpoint()

    by_store = days.groupBy("store_id").agg(F.array_sort(F.collect_list("x")).alias("own")).withColumn("usual", median(F.col("own")))
    usual = by_store.agg(F.array_sort(F.collect_list("usual")).alias("all"))
    others = F.when(F.col("usual").isNull(), median(F.col("all"))).otherwise(median_without(F.col("all"), F.col("usual")))
    # ``usual`` is a single row.
    by_store = by_store.join(F.broadcast(usual)).select("store_id", "own", others.alias("others"))

    own = F.when(F.col("x").isNull(), median(F.col("own"))).otherwise(median_without(F.col("own"), F.col("x")))
    n = F.size("own") - F.col("x").isNotNull().cast("int")
    mixed = (n * F.col("own_median") + TRUSTED_DAYS * F.col("others")) / (n + TRUSTED_DAYS)
    estimate = F.coalesce(mixed, "own_median", "others", F.lit(0.0))
    return days.join(by_store, "store_id").withColumn("own_median", own).select("store_id", F.col("day").alias("business_date"), "revenue", estimate.alias("estimate"))


def estimate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue to be expected of every store on every day, to explain the gap that missing files leave to finance's totals."""
    return daily_estimates(curated_lines(spark, data_dir), read_table(spark, data_dir, "till_exports"), read_table(spark, data_dir, "stores"))

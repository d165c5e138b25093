"""Estimates of a store's daily revenue: held out, finite and closer than the mean of the other days."""

from __future__ import annotations

import os
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tillscope.plans import missing_revenue, sales

from .conftest import data_root


@pytest.mark.parametrize("values", [[4.0], [1.0, 1.0], [1.0, 5.0, 5.0, 9.0], [2.0, 3.0, 3.0, 3.0, 8.0]])
def test_median_without_one_value(spark, values):
    rows = spark.createDataFrame([(values, v) for v in values], "all array<double>, v double")
    found = rows.select("v", missing_revenue.median(F.col("all")).alias("whole"), missing_revenue.median_without(F.col("all"), F.col("v")).alias("rest")).collect()
    for row in found:
        rest = list(values)
        rest.remove(row.v)
        assert row.whole == median(values) and row.rest == (median(rest) if rest else None)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_estimates_are_closer_than_the_mean_of_the_other_days(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = missing_revenue.estimate_missing_days(spark, path).collect()
    missing = sales.missing_store_days(spark, path).agg(F.sum("days")).first()[0]
    assert sum(r.revenue is None for r in rows) == missing and len({(r.store_id, r.business_date) for r in rows}) == len(rows)
    known = [(r.store_id, float(r.revenue), r.estimate) for r in rows if r.revenue is not None]
    by_store = {s: [x for t, x, _ in known if t == s] for s in {s for s, _, _ in known}}
    total = sum(x for _, x, _ in known)
    plain = [(sum(by_store[s]) - x) / (len(by_store[s]) - 1) if len(by_store[s]) > 1 else (total - x) / (len(known) - 1) for s, x, _ in known]
    assert mean(abs(e - x) for _, x, e in known) <= mean(abs(p - x) for p, (_, x, _) in zip(plain, known))


def test_a_day_does_not_enter_its_own_estimate(spark):
    path = os.path.join(data_root(), "sf0.001")
    curated, files, stores = sales.curated_lines(spark, path), *(sales.read_table(spark, path, t) for t in ("till_exports", "stores"))
    first = curated.agg(F.min(F.struct("store_id", "business_date"))).first()[0]
    here = (F.col("store_id") == first.store_id) & (F.col("business_date") == first.business_date)
    dearer = curated.withColumn("unit_price", F.when(here, F.col("unit_price") * 9).otherwise(F.col("unit_price")).cast("decimal(12,2)"))
    estimates = [missing_revenue.daily_estimates(lines, files, stores).where(here).first() for lines in (curated, dearer)]
    assert estimates[0].estimate == estimates[1].estimate and estimates[0].revenue != estimates[1].revenue

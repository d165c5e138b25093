"""Point-in-time joins where keys have many versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillscope.operators import temporal

OPEN_END = dt.date(9999, 12, 31)


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("crowded", [2, 10_000])
def test_bins_of_time_change_no_row(spark, monkeypatch, how, crowded):
    """Made-up versions: gaps, overlaps, reversed and open intervals, a crowded key, and null keys and dates."""
    monkeypatch.setattr(temporal, "CROWDED_VERSIONS", crowded)
    rng = random.Random(7)
    versions = [("busy", k, day(k), day(k + rng.choice([0, 0, 1, 30]))) for k in range(400)] + [("busy", 900, day(5), OPEN_END)]
    versions += [(f"p{k % 7}", 1000 + k, day(start := rng.randint(0, 400)), rng.choice([OPEN_END, day(start + rng.randint(-3, 90))])) for k in range(30)]
    versions += [("one", 2000, day(10), OPEN_END), (None, 2001, day(0), OPEN_END)]
    lines = [(k, rng.choice(["busy", "p1", "p2", "p3", "one", "none", None]), rng.choice([None, *map(day, range(-20, 900, 3))])) for k in range(800)]
    fact = spark.createDataFrame(lines, "line int, code string, sold date")
    dim = spark.createDataFrame(versions, "product string, sk int, since date, until date")
    found = temporal.temporal_join(fact, dim, [("code", "product")], "sold", "since", "until", how)
    matches = {l: [v for v in versions if l[1] == v[0] and None not in l and v[2] <= l[2] <= v[3]] for l in lines}
    if how == "left_anti":
        want = [l for l in lines if not matches[l]]
    else:
        want = [l + v for l in lines for v in (matches[l] or ([(None,) * 4] if how == "left" else []))]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_a_line_meets_few_of_ten_thousand_versions(spark):
    dim = spark.range(10_000).selectExpr("'p' AS product", "id AS sk", "date_add(DATE '2000-01-01', CAST(id AS int)) AS since", "date_add(DATE '2000-01-01', CAST(id AS int)) AS until")
    fact = spark.range(5_000).selectExpr("id", "'p' AS code", "date_add(DATE '2000-01-01', CAST(id * 2 AS int)) AS sold")
    binned_fact, binned_dim = temporal._binned(fact, dim, [("code", "product")], "sold", "since", "until")
    met = binned_fact.join(binned_dim, (binned_fact["code"] == binned_dim["product"]) & (binned_fact["_bin"] == binned_dim["_covered"])).count()
    assert met <= 3 * fact.count() and temporal.temporal_join(fact, dim, [("code", "product")], "sold", "since", "until").count() == fact.count()


def test_wide_tables_are_not_broadcast(spark):
    small, wide = spark.range(10), spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    hinted = lambda df: "ResolvedHint" in temporal.bounded_broadcast(df, 100, 5000)._jdf.queryExecution().analyzed().toString()
    assert hinted(small) and not hinted(wide) and not hinted(spark.range(101))

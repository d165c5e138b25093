"""Deliveries, restatements and baskets against plain Python on small made-up exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillscope.operators.components import connected_components
from tillscope.plans import notices, sales
from tillscope.sources.exports import parse_exports

HEADER = "bill_no,line_no,product_code,qty,unit_price,line_type,ts"


def exports(spark, files: dict[str, tuple[int, list[str]]]):
    """Made-up export lines; each file has a landing day in January 2026 and its lines."""
    rows = [(name, dt.datetime(2026, 1, day, 3), k + 1, line) for name, (day, lines) in files.items() for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_number int, line_text string")


def line(bill: str, number: int, price: str) -> str:
    return f"{bill},{number},P1,1,{price},SALE,2025-01-01T10:00:00"


FILES = {
    "SALES_S01_20251231_1__R1.csv": (2, [HEADER, line("b1", 1, "5.00"), line("b2", 1, "1.00")]),
    "SALES_S01_20251231_1.csv": (4, [HEADER, line("b1", 1, "7.50")]),
    "SALES_S01_20260101_1.csv": (3, [HEADER, line("b3", 1, "2.00")]),
    # Its line moves from January to December when the older file lands.
    "SALES_S02_20260101_1.csv": (2, [HEADER, line("b9", 1, "4.00")]),
    "SALES_S02_20251230_1.csv": (5, [HEADER, line("b9", 1, "4.00")]),
}


@pytest.mark.parametrize("first", ["", None])
def test_a_file_without_a_header_fails(spark, first):
    raw = exports(spark, {"SALES_S01_20250101_1.csv": (1, [first or "", line("b1", 1, "1.00")])})
    with pytest.raises(Exception, match="invalid export file"):
        parse_exports(raw if first == "" else raw.where("line_number > 1")).collect()


def test_restatements_equal_a_new_ingest_for_every_landing_day(spark):
    raw = exports(spark, FILES)
    want, before = set(), {}
    for day in sorted({d for d, _ in FILES.values()}):
        landed = raw.where(f"landed_at < TIMESTAMP '2026-01-{day + 1:02} 00:00:00'")
        now = {(r.year, r.month): r for r in sales.store_monthly(sales.curate(parse_exports(landed))).groupBy("year", "month").agg({"lines": "sum", "revenue": "sum"}).collect()}
        for (year, month), r in now.items():
            want.add((dt.date(2026, 1, day), year, month, r["sum(lines)"], r["sum(revenue)"], r["sum(revenue)"] - before.get((year, month), Decimal(0))))
        before = {k: r["sum(revenue)"] for k, r in now.items()}
    assert {tuple(r) for r in sales.restatements(raw).collect()} == want


def test_missing_days_start_with_the_first_file_or_the_opening(spark):
    names = ["SALES_S01_20250103_1.csv", "SALES_S01_20250106_1__R1.csv", "SALES_S02_20250101_1.csv", "SALES_S09_20250110_1.csv"]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    opened = {"S01": 1, "S02": 1, "S03": 9, "S04": 20}
    stores = spark.createDataFrame([(s, dt.date(2025, 1, d)) for s, d in opened.items()], "store_id string, opened_on date")
    day = lambda d: dt.date(2025, 1, d)
    want = {("S01", day(1), day(2), 2), ("S01", day(4), day(5), 2), ("S01", day(7), day(10), 4), ("S02", day(2), day(10), 9), ("S03", day(9), day(10), 2)}
    assert {tuple(r) for r in sales.missing_days(files, stores).collect()} == want
    assert sales.missing_days(files.where("false"), stores).count() == 0


def test_bought_together_counts_bills_once_and_skips_voided_products(spark):
    rows = [("b1", 1, 2, "SALE"), ("b1", 1, 1, "SALE"), ("b1", 2, 1, "SALE"), ("b1", 3, 1, "SALE"), ("b1", 3, -1, "VOID"), ("b2", 1, 1, "SALE"), ("b2", 2, 1, "SALE"), ("b3", 1, 1, "SALE"), (None, 2, 1, "SALE")]
    fact = spark.createDataFrame([("S01", b, p, f"P{p}", q, t) for b, p, q, t in rows], "store_id string, bill_no string, product_sk long, product_code string, qty int, line_type string")
    assert [tuple(r) for r in sales.bought_together(fact).collect()] == [(1, 2, 2, 3, 2, 2 / 3, 1.0)]


def test_components_of_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(2, 1000)] + [(1000, 1)]
    shuffled = [(10_000 + (k * 7919) % 997, 10_000 + ((k + 1) * 7919) % 997) for k in range(996)]
    star = [(50_000, 50_000 + k) for k in range(1, 300)]
    edges = spark.createDataFrame(chain + shuffled + star + [(7, 7)], "src bigint, dst bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert len(found) == 1000 + 997 + 300 and {found[k] for k in range(1, 1001)} == {1}
    assert {v for k, v in found.items() if k >= 50_000} == {50_000} and len(set(found.values())) == 3


def test_tenders_and_profiles_cover_all_notices(spark, sf_dir):
    groups = {r.notice_id: r.group_id for r in notices.duplicate_groups(spark, sf_dir).collect()}
    docs = {r.notice_id: r for r in notices.notices(spark, sf_dir).collect()}
    clusters: dict[str, list] = {}
    for key, row in docs.items():
        clusters.setdefault(groups.get(key, key), []).append(row)
    earliest = {min(c, key=lambda r: (r.published_at, r.notice_id)).notice_id: c for c in clusters.values()}
    found = notices.unique_tenders(spark, sf_dir).collect()
    assert {r.notice_id for r in found} == set(earliest) and sum(r.notice_count for r in found) == len(docs)
    for r in found:
        c = earliest[r.notice_id]
        assert r.portals == sorted({x.portal_id for x in c}) and r.last_published_at == max(x.published_at for x in c) and tuple(r)[:7] == tuple(docs[r.notice_id])[:7]
    profiles = notices.duplicate_group_profile(spark, sf_dir).collect()
    assert {r.group_id for r in profiles} == set(groups.values()) and sum(r.group_size for r in profiles) == len(groups)
    for r in profiles:
        times = [x.published_at for x in clusters[r.group_id]]
        assert abs(r.span_days - (max(times) - min(times)).total_seconds() / 86400) < 1e-9 and r.portal_count == len(r.portals)

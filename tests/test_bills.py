"""Checks of bills and goods against DuckDB, and on small made-up lines."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillscope.operators.temporal import one_version_at_a_time
from tillscope.plans import bills, sales
from tillscope.plans import bills_sql as Q
from tillscope.sources.exports import parse_exports

from .conftest import assert_same_rows, data_root, duck_for
from .test_deliveries import HEADER, exports

CASES = [
    ("quarantine_export_lines", Q.QUARANTINE_EXPORT_LINES_SQL),
    ("damaged_bills", Q.DAMAGED_BILLS_SQL),
    ("overcharged_goods", Q.OVERCHARGED_GOODS_SQL),
    ("net_category_revenue", Q.NET_CATEGORY_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(bills, name)(spark, path), duck_for(path), sql)


# Made up for the tests: a damaged bill, its resend, and lines without a bill number.
FILES = {
    "SALES_S01_20250105_1.csv": (6, [
        HEADER, "b1,1,P1,two,10.00,SALE,2025-01-05T10:00:00", "b1,3,P2,1,30.00,SALE,never", "b1,4,DISC,1,-4.00,DISCOUNT,2025-01-05T10:00:00",
        ",1,P1,1,5.00,SALE,2025-01-05T10:00:00", ",2,DISC,1,-1.00,DISCOUNT,2025-01-05T10:00:00", "b2,x,P1,1,5.00,SALE,2025-01-05T10:00:00",
    ]),
    "SALES_S01_20250105_1__R1.csv": (7, [HEADER, "b1,1,P1,2,,SALE,2025-01-05T10:00:00", "b1,1,P1,2,10.00,SALE,", "b1,3,P2,n/a,30.00,SALE,2025-01-05T10:00:00"]),
}


def test_damaged_lines_name_the_first_copy_with_all_their_values(spark):
    raw = exports(spark, FILES)
    found = bills.unreadable_lines(raw, sales.curate(parse_exports(raw))).collect()
    resend = "SALES_S01_20250105_1__R1.csv"
    assert {(r.file_name == resend, r.line_number, tuple(r.unreadable), r.kept, r.repair_file) for r in found} == {
        (False, 2, ("qty",), True, resend), (False, 3, ("ts",), True, resend), (False, 7, ("line_no",), True, None),
        (True, 2, ("unit_price",), False, "SALES_S01_20250105_1.csv"), (True, 3, ("ts",), False, "SALES_S01_20250105_1.csv"),
        (True, 4, ("qty",), False, "SALES_S01_20250105_1.csv"),
    }


def test_discounts_of_lines_without_a_bill_stay_whole(spark):
    day = dt.date(2025, 1, 1)
    products = spark.createDataFrame([(1, "P1", "C1", day, dt.date(9999, 12, 31)), (2, "P2", "C2", day, dt.date(9999, 12, 31))], "product_sk bigint, product_code string, category_id string, valid_from date, valid_to date")
    categories = spark.createDataFrame([("C1", "Tea"), ("C2", "Rice")], "category_id string, category_name string")
    found = bills.category_net(sales.curate(parse_exports(exports(spark, FILES))), products, categories).collect()
    assert {(r.category_name, r.gross_revenue, r.discount, r.net_revenue) for r in found} == {
        ("Tea", Decimal(10), 0.0, 10.0), ("Rice", Decimal(30), -4.0, 26.0), (None, Decimal(0), -1.0, -1.0)
    }


def test_overlapping_versions_become_spans_with_one_value_each_day(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [("a", day(1), day(10), 5), ("a", day(4), day(6), 9), ("a", day(6), day(20), 7), ("a", day(25), day(25), 1), ("b", day(2), dt.date(9999, 12, 31), 3), ("b", day(9), day(8), 4)]
    spans = one_version_at_a_time(spark.createDataFrame(rows, "k string, f date, t date, v int"), "k", "f", "t", bills.F.col("v")).collect()
    for key in "ab":
        for n in range(1, 31):
            want = max((v for k, f, t, v in rows if k == key and f <= day(n) <= t), default=None)
            assert [s.best for s in spans if s.k == key and s.f <= day(n) <= s.t] == ([want] if want else [])

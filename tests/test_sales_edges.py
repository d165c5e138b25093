"""Edge cases of export parsing, keep-first curation, revenue and the checksum on hand-built lines.

All export lines, bills and codes below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tillscope.operators.dedup import keep_first
from tillscope.operators.integrity import dataset_checksum, partial_digests
from tillscope.plans import sales
from tillscope.sources.exports import parse_exports

LANDED = dt.datetime(2025, 3, 2, 1, 0, 0)
COMMA = "bill_no,line_no,product_code,qty,unit_price,line_type,ts"
SEMI = "bill_no;line_no;item_code;quantity;rate;type;txn_time"
BOM = "\ufeffts,bill_no,line_no,line_type,product_code,unit_price,qty"


def raw(spark, files: dict[str, list[str]]):
    rows = [(name, LANDED, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_number int, line_text string")


def test_three_dialects_bind_by_header(spark):
    df = raw(
        spark,
        {
            "SALES_S01_20250301_T1.csv": [COMMA + "\r", "B1,1, P1 ,2,10.50,sale ,2025-03-01T23:59:00\r", ""],
            "SALES_S02_20250301_T1.csv": [SEMI, "B2;1;P2;1.250;4.00;\tSALE;02-03-2025 00:10:00"],
            "SALES_S03_20250301_T1.csv": [BOM, "1740787200,B3,1,RETURN,P3,5.00,-1"],
        },
    )
    got = {r.bill_no: r for r in parse_exports(df).collect()}
    assert got["B1"].product_code == "P1" and got["B1"].line_type == "SALE" and got["B1"].qty == Decimal("2.000")
    assert got["B1"].ts == dt.datetime(2025, 3, 1, 23, 59)
    assert got["B2"].qty == Decimal("1.250") and got["B2"].line_type == "SALE"
    # A sale after midnight keeps the business date of its file.
    assert got["B2"].business_date == dt.date(2025, 3, 1) and got["B2"].ts == dt.datetime(2025, 3, 2, 0, 10)
    assert got["B3"].ts == dt.datetime(2025, 3, 1) and got["B3"].qty == Decimal("-1.000")
    assert got["B3"].store_id == "S03"


def test_bad_values_become_null_and_row_stays(spark):
    df = raw(spark, {"SALES_S01_20250301_T1.csv": [COMMA, "B1,x,P1,N/A,1.2.5,SALE,31-02-2025 10:00:00", "B1,2,P1,,abc,SALE,"]})
    rows = parse_exports(df).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.line_number == 2][0]
    assert first.line_no is None and first.qty is None and first.unit_price is None and first.ts is None


def test_bad_file_name_fails(spark):
    df = raw(spark, {"sales_s1_2025.csv": [COMMA, "B1,1,P1,1,1.00,SALE,2025-03-01T10:00:00"]})
    with pytest.raises(PySparkException):
        parse_exports(df).collect()


def test_missing_column_fails(spark):
    df = raw(spark, {"SALES_S01_20250301_T1.csv": ["bill_no,line_no,product_code,qty,line_type,ts", "B1,1,P1,1,SALE,2025-03-01T10:00:00"]})
    with pytest.raises(PySparkException):
        parse_exports(df).collect()


def test_original_beats_resends_which_only_add_lines(spark):
    df = raw(
        spark,
        {
            "SALES_S01_20250301_T1__R1.csv": [COMMA, "B1,1,P1,1,9.99,SALE,2025-03-01T10:00:00", "B1,2,P2,1,2.00,SALE,2025-03-01T10:00:00"],
            "SALES_S01_20250301_T1.csv": [COMMA, "B1,1,P1,1,1.00,SALE,2025-03-01T10:00:00", "B1,1,P1,1,5.00,SALE,2025-03-01T10:00:00"],
        },
    )
    cur = {r.line_no: r for r in sales.curate(parse_exports(df)).collect()}
    assert cur[1].unit_price == Decimal("1.00") and cur[1].file_name == "SALES_S01_20250301_T1.csv"
    assert cur[2].unit_price == Decimal("2.00")
    conflicts = sales.conflicts(parse_exports(df)).collect()
    assert len(conflicts) == 1 and conflicts[0].copies == 3 and conflicts[0].conflicting_copies == 2
    assert conflicts[0].max_other_unit_price == Decimal("9.99")


def test_voided_bill_sums_to_zero_and_tax_is_excluded(spark):
    df = raw(
        spark,
        {
            "SALES_S05_20251003_T1.csv": [
                COMMA,
                "B1,1,P1,2,10.00,SALE,2025-10-03T10:00:00",
                "B1,2,P1,-2,10.00,VOID,2025-10-03T10:00:00",
                "B1,3,TAX,1,3.00,TAX,2025-10-03T10:00:00",
                "B1,4,TENDER,1,50.00,TENDER,2025-10-03T10:00:00",
            ]
        },
    )
    cur = sales.curate(parse_exports(df)).select(*sales.CURATED_COLUMNS)
    row = sales.store_period_revenue(cur, "S05", 2025, 10).first()
    assert row.lines == 4 and row.revenue == Decimal("0.00")
    empty = sales.store_period_revenue(cur, "S05", 2025, 11).first()
    assert empty.lines == 0 and empty.revenue is None


def test_checksum_is_order_free_and_sees_null_versus_empty(spark):
    schema = "a string, b decimal(12,2)"
    one = spark.createDataFrame([("x", Decimal("1.00")), (None, Decimal("2.00"))], schema)
    two = spark.createDataFrame([(None, Decimal("2.00")), ("x", Decimal("1.00"))], schema).repartition(3)
    empty = spark.createDataFrame([("x", Decimal("1.00")), ("", Decimal("2.00"))], schema)
    c1, c2, c3 = (dataset_checksum(d, ["a", "b"]).first() for d in (one, two, empty))
    assert c1 == c2 and c1.checksum != c3.checksum and c1.row_count == 2


def test_ingest_rerun_replaces_only_touched_store_months(spark, tmp_path, capsys):
    path = str(tmp_path / "curated")
    both = raw(
        spark,
        {
            "SALES_S01_20250301_T1.csv": [COMMA, "B1,1,P1,1,1.00,SALE,2025-03-01T10:00:00"],
            "SALES_S02_20250401_T1.csv": [COMMA, "B2,1,P1,1,1.00,SALE,2025-04-01T10:00:00"],
        },
    )
    sales.ingest(both, path, reports=True)
    again = raw(spark, {"SALES_S01_20250301_T1.csv": [COMMA, "B1,1,P1,1,1.00,SALE,2025-03-01T10:00:00", "B1,2,P1,1,1.00,SALE,2025-03-01T10:00:00"]})
    sales.ingest(again, path)
    got = sales.read_curated(spark, path).groupBy("store_id").count().orderBy("store_id").collect()
    assert [(r.store_id, r["count"]) for r in got] == [("S01", 2), ("S02", 1)]
    pruned = sales.read_curated(spark, path, "S02", 2025, 4)
    pruned.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(store_id" in plan and "(store_id" in plan and pruned.count() == 1
    audit = spark.read.option("header", True).csv(f"{path}/_audit").collect()
    assert {r.file_name: (r.raw_rows, r.kept_rows) for r in audit}["SALES_S02_20250401_T1.csv"] == ("1", "1")


def test_version_overlaps_match_all_pairs(spark):
    rows = [
        (1, "P1", dt.date(2025, 1, 1), dt.date(2025, 1, 31)),
        (2, "P1", dt.date(2025, 1, 31), dt.date(2025, 2, 10)),  # touches 1 on one day
        (3, "P1", dt.date(2025, 2, 11), dt.date(9999, 12, 31)),  # adjacent to 2: no overlap
        (4, "P1", dt.date(2025, 1, 5), dt.date(2025, 3, 1)),  # overlaps 1, 2 and 3
        (5, "P2", dt.date(2025, 1, 1), dt.date(2025, 1, 1)),
        (6, "P2", dt.date(2025, 1, 1), dt.date(2025, 1, 1)),  # same single day as 5
    ]
    products = spark.createDataFrame(rows, "product_sk bigint, product_code string, valid_from date, valid_to date")
    got = {(r.sk_a, r.sk_b): r.overlap_days for r in sales.version_overlaps(products).collect()}
    want = {}
    for a, b in [(x, y) for x in rows for y in rows if x[0] < y[0] and x[1] == y[1]]:
        lo, hi = max(a[2], b[2]), min(a[3], b[3])
        if lo <= hi:
            want[(a[0], b[0])] = (hi - lo).days + 1
    assert got == want


def test_observed_checksum_equals_checksum_query(spark, tmp_path):
    path = str(tmp_path / "curated")
    df = raw(
        spark,
        {
            "SALES_S01_20250301_T1.csv": [COMMA, "B1,1,P1,1,1.00,SALE,2025-03-01T10:00:00", "B1,2,,x,2.00,SALE,"],
            "SALES_S02_20250401_T1.csv": [SEMI, "B2;1;P2;1.5;4.00;RETURN;01-04-2025 10:00:00"],
        },
    )
    sales.ingest(df, path, reports=True)
    written = spark.read.option("header", True).csv(f"{path}/_checksum").first()
    direct = dataset_checksum(sales.read_curated(spark, path), sales.CHECKSUM_COLUMNS).first()
    assert int(written.row_count) == direct.row_count == 3
    assert written.checksum == direct.checksum


def test_each_line_is_digested_once(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "n int, word string")
    plan = partial_digests(rows, ["n", "word"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 1


def test_lines_are_sorted_once_to_keep_first_copies(spark):
    lines = spark.createDataFrame([("S01", None, 1, "b", 2, "late"), ("S01", None, 1, "a", 9, "first"), ("S01", "x", 1, "c", 1, "only")],
                                  "store_id string, bill_no string, line_no bigint, file_name string, line_number int, product_code string")
    kept = keep_first(lines)
    assert sorted(r.product_code for r in kept.collect()) == ["first", "only"]
    plan = keep_first(lines)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_lines_of_a_large_store_are_shuffled_once_and_written_where_they_are(spark, tmp_path):
    lines = [f"B{n // 3},{n % 3},P{n},1,2.00,SALE,2025-03-01T10:00:00" for n in range(60)]
    df = raw(
        spark,
        {
            "SALES_S01_20250301_T1.csv": [COMMA, *lines],
            "SALES_S01_20250401_T1__R1.csv": [COMMA, *[line.replace(",SALE", ",VOID") for line in lines], ",,P,1,1.00,SALE,"],
            "SALES_S02_20250401_T1.csv": [COMMA, lines[0]],
        },
    )
    placed = sales.placed_by_store(parse_exports(df), df, lines_per_share=10)
    found = sales.curate(placed, placed=["store_id", "share"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, sales.curate(parse_exports(df)).select(*found.columns).collect()))
    assert placed.select("share").distinct().count() > 1
    # The table has a file for each store, month and task, so few of them hold a store's lines.
    sales.ingest(df, str(tmp_path / "curated"))
    assert len(list((tmp_path / "curated").rglob("store_id=S01/*/month=3/*.parquet"))) == 1

"""Loading files as they are delivered. All lines and texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from tillscope.plans.sales import ingest_export_folder, read_finance_file
from tillscope.sources.notice_files import load_notice_files

HEADER = "bill_no,line_no,product_code,qty,unit_price,line_type,ts"
LINE = "B1,1,P1,2,10.00,SALE,2025-01-02 10:00:00"


def save(path, text: str) -> None:
    path.write_bytes(text.encode())


def test_csv_and_parquet_exports_land_in_one_table(spark, tmp_path):
    save(tmp_path / "SALES_S01_20250102.csv", f"﻿{HEADER}\r\n{LINE}\r\n\r\n")
    resend = tmp_path / "SALES_S01_20250102__R1.parquet"
    columns = ["item_code", "bill_no", "line_no", "quantity", "rate", "type", "txn_time"]
    rows = [["P1", "B1", "1", "9", "99.00", "SALE", None], ["P2", "B1", "2", "x", "5.00", "sale ", None]]
    pd.DataFrame(rows, columns=columns).to_parquet(resend)
    os.utime(resend, (1_700_000_000.75,) * 2)
    first, second = ingest_export_folder(spark, str(tmp_path), str(tmp_path / "_table")).orderBy("line_no").collect()
    assert (first.product_code, first.qty, first.unit_price) == ("P1", Decimal("2.000"), Decimal("10.00"))
    assert (second.product_code, second.qty, second.line_type, second.store_id) == ("P2", None, "SALE", "S01")
    assert second.arrived_at.timestamp() == 1_700_000_000


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        (None, "", "no export files"),
        ("SALES_S01_20250102.json", "{}", "unknown format"),
        ("TOTALS.csv", f"{HEADER}\n{LINE}", "invalid export file name"),
        ("SALES_S01_20250102.csv", "", "without a header"),
        ("SALES_S01_20250102.csv", LINE + "\n" + LINE, "missing column"),
        ("SALES_S01_20250102.csv", HEADER.replace("qty,", "") + "\n" + LINE, "missing column qty"),
        ("SALES_S01_20250102.csv", HEADER.replace("qty,", ""), "missing column qty"),
    ],
)
def test_bad_export_folder_fails(spark, tmp_path, name, text, message):
    folder = tmp_path / "landing"
    folder.mkdir()
    if name:
        save(folder / name, text)
    with pytest.raises(Exception, match=message):
        ingest_export_folder(spark, str(folder), str(tmp_path / "table"))


def test_parquet_export_without_a_required_column_fails(spark, tmp_path):
    pd.DataFrame({"bill_no": ["B1"]}).to_parquet(tmp_path / "SALES_S01_20250102__R1.parquet")
    with pytest.raises(Exception, match="missing columns line_no"):
        ingest_export_folder(spark, str(tmp_path), str(tmp_path / "_table"))


def test_finance_file_skips_malformed_lines(spark, tmp_path):
    save(tmp_path / "finance.csv", "month,finance_revenue\nMay ,10.005\nJune,n/a\nSept,4,41,20,118.00\n,-7\nJuly,+3\nTotal,1\nTotal,1\n")
    rows = read_finance_file(spark, str(tmp_path / "finance.csv")).collect()
    want = [("May ", "10.01"), (None, "-7.00"), ("Total", "1.00"), ("Total", "1.00")]
    assert sorted(map(repr, map(tuple, rows))) == sorted(repr((m, Decimal(v))) for m, v in want)


def test_notice_files_keep_text_as_it_is(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    head = "notice_id,portal_id,published_at,title,body,estimated_value,closing_date\n"
    body = ' first\r\nsecond, "quoted" \\ and\rthird\n\n '
    quoted = '"' + body.replace('"', '""') + '"'
    save(tmp_path / "shards/a.csv", head + f"007,p1,2025-03-04T05:06:07.000008+00:00,NA,{quoted},12.50,2025-04-01\n")
    save(tmp_path / "shards/b.csv", head + f"007,p1,2025-03-04T05:06:07.000008+00:00,NA,{quoted},12.50,2025-04-01\n8,p2,,null,\"\",,\n")
    save(tmp_path / "pairs.csv", "notice_id_a,notice_id_b,label\n007,8,same\n007,8,same\n")
    out = str(tmp_path / "tables")
    a, b = load_notice_files(spark, str(tmp_path / "shards"), str(tmp_path / "pairs.csv"), out).orderBy("notice_id").collect()
    assert (a.notice_id, a.title, a.body, a.estimated_value, a.closing_date) == ("007", "NA", body, Decimal("12.50"), dt.date(2025, 4, 1))
    assert a.published_at.microsecond == 8
    assert tuple(b) == ("8", "p2", None, "null", None, None, None)
    assert spark.read.parquet(f"{out}/labelled_pairs.parquet").count() == 2

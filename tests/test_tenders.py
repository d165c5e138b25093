"""Facts, changes and search over notices against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from tillscope.functions.facts import amounts, day_of
from tillscope.functions.text import folded, masked_pieces
from tillscope.plans import notices, tenders

from .conftest import data_root


@pytest.mark.parametrize("text,want", [
    ("Rs. 1,23,456/- or INR 5 and ₹7.505", ["5", "7.51", "123456"]),
    ("rupees 2.5 crore, 3 lakhs, 4cr. and rs5 lakh", ["300000", "500000", "25000000", "40000000"]),
    ("12 works, 5 crabs, offers 10, Rs. ten, 3 lakhsx", []),
    ("Rs. " + "9" * 50, []),
])
def test_amounts(text, want):
    assert amounts(folded(text, None)) == [Decimal(x) for x in want]


@pytest.mark.parametrize("text,want", [
    ("05/03/2025", dt.date(2025, 3, 5)), ("2025-03-05", dt.date(2025, 3, 5)), ("5 mar 25", dt.date(2025, 3, 5)),
    ("march 5, 2025", dt.date(2025, 3, 5)), ("31.02.2025", None), ("12 units 2025", None), ("03-25-2025", None),
])
def test_dates(text, want):
    assert masked_pieces(text)["DATE"] == [text] and day_of(text) == want


def test_facts_of_a_notice(spark, tmp_path):
    made_up = [("n1", "p", dt.datetime(2025, 1, 1), "Ref/12-A npas-7", "PWD/9 by 1.2.2025 for Rs 10"), ("n2", "p", dt.datetime(2025, 1, 1), None, None)]
    spark.createDataFrame(made_up * 2, "notice_id string, portal_id string, published_at timestamp, title string, body string").write.parquet(f"{tmp_path}/notices.parquet")
    found = {r.notice_id: tuple(r)[1:] for r in tenders.notice_facts(spark, str(tmp_path)).collect()}
    assert found == {"n1": (["NPAS-7", "PWD-9", "REF-12-A"], [Decimal("10.00")], [dt.date(2025, 2, 1)]), "n2": ([], [], [])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_follow_each_tender_in_time(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = {r.notice_id: r for r in notices.notices(spark, path).collect()}
    texts = {r.notice_id: r.normalized_text.split() for r in notices.normalize_notices(spark, path).collect()}
    groups = collections.defaultdict(list)
    for r in notices.duplicate_groups(spark, path).collect():
        groups[r.group_id].append((rows[r.notice_id].published_at, r.notice_id))
    want = {}
    for members in groups.values():
        members.sort()
        for (_, a), (_, b) in zip(members, members[1:]):
            old, new = collections.Counter(texts[a]), collections.Counter(texts[b])
            want[b] = (a, rows[a].estimated_value, rows[b].estimated_value, rows[a].closing_date, rows[b].closing_date, sorted((new - old).elements()), sorted((old - new).elements()))
    assert want and {r.notice_id: tuple(r)[1:] for r in tenders.republication_changes(spark, path).collect()} == want


def test_a_large_group_is_ordered_over_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 4 = 0, id, 1) AS tender", "(id * 7919) % 20000 AS at", "id")
    order = collections.defaultdict(list)
    for r in rows.collect():
        order[r.tender].append((r.at, r.id))
    want = {(b, a) for members in order.values() for (_, a), (_, b) in zip(sorted(members), sorted(members)[1:])}
    found = tenders.with_previous(rows.repartition(5), "tender", ["at", "id"], "id")
    assert {(r.id, r.previous_id) for r in found.collect()} == want


def test_search_scores_and_ties(spark):
    texts = {"a": "solar pumps for water", "b": "water water tank", "c": "", "d": "solar pumps for water", "e": "roads"}
    docs = spark.createDataFrame([(k, k.upper(), t) for k, t in texts.items()], "notice_id string, title string, normalized_text string")
    mean = sum(len(t.split()) for t in texts.values()) / len(texts)

    def score(text: str, search: str) -> float:
        words, total = text.split(), 0.0
        for term in search.split():
            d, f = sum(term in t.split() for t in texts.values()), words.count(term)
            total += math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        return round(total, 6)

    found = tenders.best_matches(docs, ["solar water", "bridge"], top=2).collect()
    assert [(r.rank, r.notice_id, r.title, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, "a", "A", score(texts["a"], "solar water")), (2, "d", "D", score(texts["d"], "solar water"))]
    assert [r.notice_id for r in tenders.best_matches(docs, ["water"]).orderBy("rank").collect()] == ["b", "a", "d"]


def test_search_finds_each_tender_once(spark):
    path = os.path.join(data_root(), "sf0.001")
    found = tenders.search_tenders(spark, path).collect()
    assert found and len({(r.search, r.notice_id) for r in found}) == len(found) and max(r["rank"] for r in found) <= 20

"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tillscope.llm import exact_duplicates, near_duplicates, repeated_passages
from tillscope.llm.stored import rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(table) -> dict:
    return {row.doc_id: row.text or "" for row in table.select("doc_id", "text").collect()}


def test_exact_duplicates_match_brute_force(documents):
    texts = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t) for k, t in texts_of(documents).items()}
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault(text, []).append(key)
    want = {(k, min(groups[t]), len(groups[t]), k == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items()}
    assert {tuple(row)[:5] for row in exact_duplicates.exact_duplicates(documents).collect()} == want


def test_texts_held_by_many_rows_are_salted_without_changing_the_result(spark):
    rows = spark.range(3000).selectExpr("id + 7 AS doc_id", "IF(id % 2 = 0, 'the same', concat('text ', id)) AS text")
    found = exact_duplicates.exact_duplicates(rows)
    assert found.where("kept").count() == 1501
    assert {tuple(row) for row in found.where("group_size > 1").select("keep_id", "group_size").distinct().collect()} == {(7, 1500)}


def test_dropping_exact_duplicates_keeps_columns_and_one_of_repeated_rows(with_repeats):
    left = exact_duplicates.drop_exact_duplicates(with_repeats)
    assert left.columns == with_repeats.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "") for row in left.collect()]
    assert len(texts) == len(set(texts)) and left.where("doc_id IS NULL").count() == 0


def brute_groups(texts: dict, size: int, percent: int) -> set:
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[key] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(k, len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize(("cell", "words", "percent"), [(near_duplicates.CELL_SHINGLES, 4, 85), (150, 4, 85), (150, 5, 80)])
def test_near_duplicates_match_brute_force(documents, monkeypatch, cell, words, percent):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)  # small cells split the gatherings into blocks
    found = near_duplicates.link_near_duplicates(documents, words=words, percent=percent)
    assert {tuple(row) for row in found.collect()} == brute_groups(texts_of(documents), words, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(3)
    bands = near_duplicates.size_bands(percent, 1 << 20)
    for size in (6, 7, 13, 40, 41, 160, 900):
        for _ in range(60):
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            most = size * (100 - percent) // 100  # removing that many leaves enough in common
            b = np.unique(a[rng.permutation(size)[: size - rng.integers(0, most + 1)]])
            a = np.unique(a)
            assert len(a) == len(b) or np.intersect1d(near_duplicates.signatures(a, bands), near_duplicates.signatures(b, bands)).size


def test_unrelated_sets_hardly_meet():
    """Few unrelated sets have a signature in common, and sets that share a passage only are no likely partners."""
    rng = np.random.default_rng(4)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    bands = near_duplicates.size_bands(80, 1 << 20)
    signed = [near_duplicates.signatures(draw(150 + k % 150), bands) for k in range(3000)]
    found, times = np.unique(np.concatenate(signed), return_counts=True)
    assert (times - 1).sum() < 300 and len(found) > 100 * len(signed)
    passage = draw(60)
    sets = [np.concatenate((draw(140 + k % 20), passage)) for k in range(500)]
    sets.append(sets[7][3:])
    folds = [near_duplicates.fold(s, near_duplicates.fold_bits(len(s))).tobytes() for s in sets]
    assert np.flatnonzero(near_duplicates.with_partners(np.array(list(map(len, sets))), folds, 80)).tolist() == [7, 500]


def test_dropping_near_duplicates_keeps_the_smallest_id(with_repeats, documents):
    left = near_duplicates.drop_near_duplicates(documents)
    want = {k for k, _, group in brute_groups(texts_of(documents), 5, 80) if k == group}
    assert left.columns == documents.columns and {row.doc_id for row in left.collect()} == want
    near_duplicates.drop_near_duplicates(with_repeats).collect()


def test_repeated_passages_match_brute_force(documents):
    texts = {k: t.encode() for k, t in texts_of(documents).items()}
    seen: dict[bytes, int] = {}
    for data in texts.values():
        for start in range(len(data) - 199):
            seen[data[start : start + 200]] = seen.get(data[start : start + 200], 0) + 1
    want = set()
    for key, data in texts.items():
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 199):
            if seen[data[start : start + 200]] > 1:
                gone[start : start + 200] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want.add((key, bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), spans))
    assert {(r[0], bytes(r[1]), *r[2:]) for r in map(tuple, repeated_passages.remove_repeated_passages(documents).collect())} == want


def test_a_passage_in_very_many_texts_is_counted_without_gathering_its_rows(documents, monkeypatch):
    """A window function would need all rows of a key in one task."""
    plans, stored = [], repeated_passages.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(repeated_passages, "stored", noted)
    repeated_passages.remove_repeated_passages(documents)
    assert plans and not any("Window" in plan for plan in plans)


def test_empty_tables_and_repeated_rows(empty, with_repeats):
    for operator in (exact_duplicates.exact_duplicates, near_duplicates.link_near_duplicates, repeated_passages.remove_repeated_passages):
        assert operator(empty).count() == 0
        assert operator(with_repeats).count() >= with_repeats.count()
    for drop in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        assert drop(empty).count() == 0


def test_a_filter_of_fixed_size_keeps_all_wanted_rows(spark):
    rows, wanted = spark.range(200_000), spark.range(5, 200_000, 1000).withColumnRenamed("id", "key")
    kept = {r.id for r in rows_of(rows.withColumnRenamed("id", "key"), "key", wanted).withColumnRenamed("key", "id").collect()}
    assert kept >= set(range(5, 200_000, 1000)) and len(kept) < 300
    assert rows_of(rows, "id", rows.where("false")).count() == 0

"""Notice queries checked against brute-force Python on small inputs."""

from __future__ import annotations

import itertools
import math
import os
import shutil
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillscope.functions.minhash import PRIME, band_keys, coefficients, signature_batch
from tillscope.functions.text import NOTICES_AT_A_TIME, _feature_batches, normalize, word_shingles
from tillscope.operators import lsh
from tillscope.plans import notices as N
from tillscope.sources.tables import path_exists

from .conftest import data_root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def test_normalize_masks_codes_amounts_dates_and_boilerplate():
    # Notice text made up for the test.
    text = normalize(
        "ＲＯＡＤ Widening",
        "Ref PWD/2025/8661 Rs. 1,23,456/- and 2.5 crore by 12-03-2025, 2025/01/15, 5 March 2025, March 5, 2025. "
        "National Procurement Aggregation Service café",
    )
    assert text == "road widening ref and by caf"


def test_normalize_null_parts_and_money_quirk():
    assert normalize(None, "Tenders, invited") == "tende invited"
    assert normalize(None, None) == ""


def test_shingles_below_size_are_empty():
    assert word_shingles(["a", "b"], 3) == []
    assert word_shingles("a b a b a".split(), 3) == ["a b a", "b a b"]


def _sets(spark, path):
    rows = N.notice_shingles(spark, path).collect()
    return {r.notice_id: (set(r.shingles_3), set(r.shingles_5)) for r in rows}


def _jac(a, b):
    u = a | b
    return 0.0 if not u else len(a & b) / len(u)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pair_similarity_matches_python(spark, name):
    path = folder(name)
    sets = _sets(spark, path)
    rows = N.scored_pairs(spark, path).collect()
    pairs = spark.read.parquet(f"{path}/labelled_pairs.parquet").collect()
    assert len(rows) == len(pairs)
    for r in rows:
        assert math.isclose(r.jaccard_3, _jac(sets[r.id_a][0], sets[r.id_b][0]))
        assert math.isclose(r.jaccard_5, _jac(sets[r.id_a][1], sets[r.id_b][1]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_exact_similar_pairs_matches_all_pairs(spark, name):
    path = folder(name)
    sets = _sets(spark, path)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = _jac(sets[a][1], sets[b][1])
        if j >= 0.5:
            want[(a, b)] = j
    got = {(r.id_a, r.id_b): r.jaccard_5 for r in N.exact_similar_pairs(spark, path).collect()}
    assert got.keys() == want.keys()
    for k, j in want.items():
        assert math.isclose(got[k], j)


def _signatures(spark, path):
    return {r.notice_id: list(r.signature) for r in N.minhash_signatures(spark, path).collect()}


def _buckets(sig, bands=48, rows=8):
    return [tuple(sig[k * rows : (k + 1) * rows]) for k in range(bands)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lsh_candidates_match_band_comparison(spark, name):
    path = folder(name)
    sigs = _signatures(spark, path)
    probes = {r.notice_id_a for r in spark.read.parquet(f"{path}/labelled_pairs.parquet").collect()}
    want = set()
    for p in probes:
        bp = _buckets(sigs[p])
        for other, s in sigs.items():
            if other != p and any(x == y for x, y in zip(bp, _buckets(s))):
                want.add((p, other))
    got = {(r.probe_id, r.candidate_id) for r in N.lsh_candidates(spark, path).collect()}
    assert got == want


def test_capped_candidates_match_bucket_sizes(spark):
    path = folder("odd")
    sigs = _signatures(spark, path)
    sizes = {}
    for s in sigs.values():
        for k, b in enumerate(_buckets(s)):
            sizes[(k, b)] = sizes.get((k, b), 0) + 1
    probes = {r.notice_id_a for r in spark.read.parquet(f"{path}/labelled_pairs.parquet").collect()}
    want = set()
    for p in probes:
        for other, s in sigs.items():
            if other == p:
                continue
            shared = [sizes[(k, x)] for k, (x, y) in enumerate(zip(_buckets(sigs[p]), _buckets(s))) if x == y]
            for cap in (25, 50, 100):
                if shared and min(shared) <= cap:
                    want.add((cap, p, other))
    got = {(r.cap, r.probe_id, r.candidate_id) for r in N.lsh_candidates_capped(spark, path).collect()}
    assert got == want


def test_equal_sets_share_signatures_and_estimates_are_close(spark):
    path = folder("sf0.001")
    sets = _sets(spark, path)
    sigs = _signatures(spark, path)
    errors = []
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a][1], sets[b][1]
        if sa == sb:
            assert sigs[a] == sigs[b]
        if sa or sb:
            est = sum(x == y for x, y in zip(sigs[a], sigs[b])) / 384
            errors.append(est - _jac(sa, sb))
    assert sum(abs(e) > 0.15 for e in errors) <= max(1, len(errors) // 1000)
    assert abs(sum(errors) / len(errors)) < 0.01


def test_duplicate_groups_are_connected_components(spark):
    path = folder("odd")
    edges = [(r.id_a, r.id_b) for r in N.exact_similar_pairs(spark, path).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}
    got = {r.notice_id: (r.group_id, r.group_size) for r in N.duplicate_groups(spark, path).collect()}
    assert got == want


def test_bucket_profile_sums_to_memberships(spark):
    path = folder("sf0.001")
    prof = N.bucket_profile(spark, path)
    total = prof.agg(F.sum("size")).first()[0]
    distinct = spark.read.parquet(f"{path}/notices.parquet").select("notice_id").distinct().count()
    assert total == 48 * distinct
    assert prof.where(F.col("dominant_portal_count") > F.col("size")).count() == 0


def rows_read(df) -> int:
    """Rows that the scans of a plan without shuffles handed on."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_small_lookups_skip_row_groups_without_their_keys(spark, tmp_path):
    path = str(tmp_path / "index")
    rows = spark.range(40_000).selectExpr("CAST(id % 4 AS int) AS band", "sha2(CAST(id AS string), 256) AS bucket_key", "concat('n', id DIV 4) AS notice_id")
    lsh.write_index(rows, path)
    stored = N.read_index(spark, path)
    late = spark.createDataFrame([(0, "late", "n5x"), (1, "later", "n5x")], "band int, bucket_key string, notice_id string")
    assert rows_read(lsh.holding(stored, "notice_id", late)) == 0
    assert rows_read(lsh.holding(stored, "bucket_key", rows.where("id = 8"))) <= 10_000
    assert lsh.holding(stored, "notice_id", rows, most=9).count() == 40_000
    known = rows.where("id < 12")
    assert lsh.holding(stored, "notice_id", known).join(known, ["band", "bucket_key", "notice_id"]).count() == 12
    assert N.append_memberships(path, late.union(known)).count() == 2
    assert N.append_memberships(path, late.union(known)).count() == 0
    assert N.read_index(spark, path).count() == 40_002


def test_append_index_twice_inserts_nothing_the_second_time(spark):
    rows = {r.append: r for r in N.append_index(spark, folder("sf0.001")).collect()}
    distinct = spark.read.parquet(f"{folder('sf0.001')}/notices.parquet").select("notice_id").distinct().count()
    assert rows[1].after == 48 * distinct
    assert rows[2].inserted == 0 and rows[2].before == rows[2].after == rows[1].after


def test_cap_sweep_never_rises_as_cap_tightens(spark):
    rows = {r.bucket_cap: r for r in N.bucket_cap_sweep(spark, folder("odd")).collect()}
    order = ["none", "100", "50", "25"]
    for wide, tight in zip(order, order[1:]):
        assert rows[tight].candidate_work <= rows[wide].candidate_work
        assert rows[tight].same_pairs_retrieved <= rows[wide].same_pairs_retrieved


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_match_sql(spark, name):
    from tillscope.plans import notices_sql

    from .conftest import assert_same_rows, duck_for

    con = duck_for(folder(name))
    assert_same_rows(N.label_counts(spark, folder(name)), con, notices_sql.LABEL_COUNTS_SQL)
    assert_same_rows(N.top_portals(spark, folder(name)), con, notices_sql.TOP_PORTALS_SQL)


def test_shingles_are_handed_on_a_few_notices_at_a_time():
    # Notice texts made up for the test.
    batch = pa.RecordBatch.from_pydict({"notice_id": [str(i) for i in range(1000)], "title": ["Supply of"] * 1000, "body": [None, "steel pipes to town"] * 500})
    parts = list(_feature_batches(iter([batch])))
    assert max(p.num_rows for p in parts) <= NOTICES_AT_A_TIME
    rows = [row for p in parts for row in p.to_pylist()]
    assert [r["notice_id"] for r in rows] == batch["notice_id"].to_pylist()
    assert rows[0]["n_words"] == 2 and rows[0]["shingles_3"] == []
    assert rows[1]["shingles_5"] == ["supply of steel pipes to", "of steel pipes to town"]


def test_signatures_of_long_notices_take_little_memory():
    a, b = coefficients()
    hashes = np.random.default_rng(1).integers(0, PRIME, 20_000)
    lists = pa.array([hashes, [], hashes[:1500]], pa.list_(pa.int64()))
    tracemalloc.start()
    found = signature_batch(lists, a, b).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
    assert found[1] == [PRIME] * len(a)
    assert found[2] == [int(((hashes[:1500] * x + y) % PRIME).min()) for x, y in zip(a, b)]


def test_bucket_profile_stores_no_index(spark, tmp_path):
    path = str(tmp_path)
    shutil.copy(f"{folder('sf0.001')}/notices.parquet", path)
    profile = N.bucket_profile(spark, path)
    assert profile.agg(F.max(F.length("bucket_key"))).first()[0] == 16
    assert not path_exists(spark, N.index_path(spark, path))
    assert not path_exists(spark, f"{N.index_path(spark, path)}-groups")


def test_bucket_keys_are_equal_only_for_equal_values(spark):
    # The joined digits of the first two are the same.
    rows = spark.createDataFrame([([1, 23, 4, 5],), ([12, 3, 4, 5],), ([1, 23, 5, 4],)], "signature array<bigint>")
    first, second, third = (r[0] for r in rows.select(band_keys(F.col("signature"), 2, 2)).collect())
    assert first[0] == third[0] != second[0]
    assert first[1] == second[1] != third[1]


def test_group_index_lists_only_buckets_with_candidates(spark):
    rows = [("a", [1, 2, 3, 4]), ("b", [1, 2, 3, 4]), ("c", [1, 2, 7, 8]), ("d", [5, 6, 9, 9])]
    gindex, members = lsh.group_index(spark.createDataFrame(rows, "notice_id string, signature array<bigint>"), bands=2, rows=2)
    group = dict(members.collect())
    assert group["a"] == group["b"] and len(set(group.values())) == 3
    found = {(r["band"], r["group"], r["size"]) for r in gindex.collect()}
    assert found == {(0, group["a"], 3), (0, group["c"], 3), (1, group["a"], 2)}

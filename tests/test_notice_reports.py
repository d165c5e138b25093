"""Reports on notices against the same figures worked out in Python from shingle sets and signatures."""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tillscope.plans import notices as N

from .conftest import data_root

BANDS = range(48)


def band(signature, k, rows=8):
    return tuple(signature[k * rows : (k + 1) * rows])


def jac(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


class Corpus:
    """Everything the expected figures are worked out from, collected once."""

    def __init__(self, spark, path):
        self.path = path
        self.docs = {r.notice_id: r for r in N.notice_features(spark, path).collect()}
        self.three = {i: set(r.shingles_3) for i, r in self.docs.items()}
        self.five = {i: set(r.shingles_5) for i, r in self.docs.items()}
        self.pairs = [(r.notice_id_a, r.notice_id_b, r.label.lower()) for r in spark.read.parquet(f"{path}/labelled_pairs.parquet").collect()]
        self.scores = [(label, jac(self.three[a], self.three[b]), jac(self.five[a], self.five[b])) for a, b, label in self.pairs]
        self.buckets = defaultdict(set)
        for i, r in self.docs.items():
            for k in BANDS:
                self.buckets[k, band(r.signature, k)].add(i)
        self.sizes = sorted(len(b) for b in self.buckets.values())
        self.errors = [
            (a, b, label, five, float(np.mean(np.array(self.docs[a].signature) == np.array(self.docs[b].signature))))
            for (a, b, label), (_, _, five) in zip(self.pairs, self.scores)
        ]

    def shared_sizes(self, probe):
        """Smallest shared bucket of every other notice that shares one with ``probe``."""
        found = {}
        for k in BANDS:
            bucket = self.buckets[k, band(self.docs[probe].signature, k)]
            for other in bucket - {probe}:
                found[other] = min(found.get(other, len(bucket)), len(bucket))
        return found


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus(spark, os.path.join(data_root(), "odd"))


def test_similarity_by_label(spark, corpus):
    for r in N.similarity_by_label(spark, corpus.path).collect():
        values = [s[1 if r.shingle_size == 3 else 2] for s in corpus.scores if s[0] == r.label]
        assert (r.pairs, r.median_jaccard, r.mean_jaccard) == (len(values), pytest.approx(median(values)), pytest.approx(mean(values)))


def test_thresholds(spark, corpus):
    sweep = N.threshold_sweep(spark, corpus.path).collect()
    assert len(sweep) == 38
    for r in sweep + N.threshold_errors(spark, corpus.path).collect():
        column = 1 if r.score == "jaccard_3" else 2
        seen = Counter((s[column] >= r.threshold, s[0] == "same") for s in corpus.scores)
        got = (r.true_positives, r.false_positives, r.true_negatives, r.false_negatives)
        assert got == (seen[True, True], seen[True, False], seen[False, False], seen[False, True])
        if "accuracy" in r:
            assert r.accuracy == pytest.approx((got[0] + got[2]) / len(corpus.scores))
            assert r.f1 == pytest.approx(2 * got[0] / max(1, 2 * got[0] + got[1] + got[3]))


def test_example_pairs(spark, corpus):
    for r in N.example_pairs(spark, corpus.path).collect():
        assert (r.id_a, r.id_b) == min((a, b) for a, b, label in corpus.pairs if label == r.label)
        assert (r.title_a, r.title_b) == (corpus.docs[r.id_a].title, corpus.docs[r.id_b].title)


def test_estimate_errors(spark, corpus):
    errors = [abs(estimate - exact) for *_, exact, estimate in corpus.errors]
    got = N.minhash_pair_errors(spark, corpus.path).collect()
    assert sorted(r.absolute_error for r in got) == pytest.approx(sorted(errors))
    s = N.minhash_error_summary(spark, corpus.path).first()
    want = [len(errors), mean(errors), median(errors), float(np.percentile(errors, 95)), max(errors)]
    assert [s.pairs, s.mean_error, s.median_error, s.p95_error, s.max_error] == pytest.approx(want)
    for r in N.minhash_tolerance_failures(spark, corpus.path).collect():
        failures = sum(e > r.tolerance for e in errors)
        assert (r.failures, r.percentage) == (failures, pytest.approx(100 * failures / len(errors)))
    for r in N.minhash_error_by_label(spark, corpus.path).collect():
        own = [e for e, pair in zip(errors, corpus.errors) if pair[2] == r.label]
        assert [r.pairs, r.mean_error, r.median_error, r.max_error] == pytest.approx([len(own), mean(own), median(own), max(own)])
    worst = N.worst_estimates(spark, corpus.path).orderBy("rank").collect()
    assert [r.absolute_error for r in worst] == pytest.approx(sorted(errors, reverse=True)[:10])


def test_banding_recall_sweep(spark, corpus):
    same = [(a, b, exact) for a, b, label, exact, _ in corpus.errors if label == "same"]
    for r in N.banding_recall_sweep(spark, corpus.path).collect():
        sig = lambda i, k: band(corpus.docs[i].signature, k, r.rows_per_band)
        hits = sum(any(sig(a, k) == sig(b, k) for k in range(r.bands)) for a, b, _ in same)
        expected = mean(1 - (1 - j**r.rows_per_band) ** r.bands for *_, j in same)
        assert (r.same_pairs, r.retrieved, r.expected_recall) == (len(same), hits, pytest.approx(expected))


def test_buckets(spark, corpus):
    index = N.lsh_index(spark, corpus.path).collect()
    members = defaultdict(set)
    for r in index:
        members[r.band, r.bucket_key].add(r.notice_id)
    assert len(index) == 48 * len(corpus.docs)
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, corpus.buckets.values()))

    s = N.bucket_size_stats(spark, corpus.path).first()
    want = [len(index), len(members), mean(corpus.sizes), median(corpus.sizes), float(np.percentile(corpus.sizes, 95)), corpus.sizes[-1]]
    assert [s.memberships, s.buckets, s.mean_size, s.median_size, s.p95_size, s.max_size] == pytest.approx(want)

    hot = N.hot_buckets(spark, corpus.path).orderBy("rank").collect()
    first = sorted(members, key=lambda b: (-len(members[b]), b))[:20]
    assert [(r.band, r.bucket_key, r.size) for r in hot] == [(*b, len(members[b])) for b in first]
    for r in hot:
        portals = Counter(corpus.docs[i].portal_id for i in members[r.band, r.bucket_key])
        top = min(portals, key=lambda p: (-portals[p], p))
        assert (r.dominant_portal, r.dominant_portal_count) == (top, portals[top])

    found = N.lookup_bucket(spark, corpus.path).collect()
    assert {(r.notice_id, r.portal_id) for r in found} == {(i, corpus.docs[i].portal_id) for i in members[first[0]]}
    assert len(found) == hot[0].size

    work, n = N.candidate_work(spark, corpus.path).first(), len(corpus.docs)
    assert work.candidate_work == sum(s * (s - 1) for s in corpus.sizes)
    assert (work.all_pairs, work.avoided) == (n * (n - 1) // 2, n * (n - 1) // 2 - work.candidate_work)


def test_retrieval(spark, corpus):
    found = {a: corpus.shared_sizes(a) for a, _, _ in corpus.pairs}
    want = sorted((a, b, label, b in found[a], len(found[a])) for a, b, label in corpus.pairs)
    rows = N.lsh_pair_retrieval(spark, corpus.path).collect()
    assert sorted((r.notice_id_a, r.notice_id_b, r.label, r.retrieved, r.candidate_count) for r in rows) == want

    same = [w for w in want if w[2] == "same"]
    recall = N.lsh_recall(spark, corpus.path).first()
    assert (recall.same_pairs, recall.same_retrieved) == (len(same), sum(w[3] for w in same))
    counts = [w[4] for w in want]
    assert [recall.mean_candidates, recall.median_candidates, recall.max_candidates] == pytest.approx([mean(counts), median(counts), max(counts)])

    curve = N.lsh_survival_curve(spark, corpus.path).collect()
    bins = Counter(min(9, next(i for i in range(9, -1, -1) if five >= N.SURVIVAL_EDGES[i])) for _, _, five in corpus.scores)
    assert sorted(r.similarity_bin for r in curve) == [r.similarity_bin for r in curve]
    assert [r.pairs for r in curve] == [bins[i] for i in range(10)]
    assert sum(r.survived for r in curve) == sum(w[3] for w in want)

    for r in N.bucket_cap_sweep(spark, corpus.path).collect():
        cap = float("inf") if r.bucket_cap == "none" else int(r.bucket_cap)
        assert r.candidate_work == sum(sum(size <= cap for size in found[a].values()) for a, _, _ in corpus.pairs)
        assert r.same_pairs_retrieved == sum(found[a].get(b, float("inf")) <= cap and b in found[a] for a, b, label in corpus.pairs if label == "same")


def test_corpus_wide_duplicates(spark, corpus):
    similar = {(a, b) for a, b in itertools.combinations(sorted(corpus.docs), 2) if jac(corpus.five[a], corpus.five[b]) >= 0.5}
    by_index = {(r.id_a, r.id_b) for r in N.corpus_near_duplicates(spark, corpus.path).collect()}
    assert by_index == {(a, b) for a, b in similar if b in corpus.shared_sizes(a)}

    portal = {i: r.portal_id for i, r in corpus.docs.items()}
    same, other = set(), set()
    for a, b in similar:
        (same if portal[a] == portal[b] else other).update((a, b))
    want = {p: (n, sum(portal[i] == p for i in same), sum(portal[i] == p for i in other)) for p, n in Counter(portal.values()).items()}
    rates = N.portal_duplicate_rates(spark, corpus.path).collect()
    assert {r.portal_id: (r.notices, r.with_same_portal_duplicate, r.with_other_portal_duplicate) for r in rates} == want


def test_common_shingles(spark, corpus):
    counts = Counter(s for shingles in corpus.five.values() for s in shingles)
    rows = N.common_shingles(spark, corpus.path).orderBy("rank").collect()
    assert [(r.shingle, r.notices) for r in rows] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:20]


def test_pair_naming_an_unknown_notice_fails(spark, corpus):
    pairs = spark.createDataFrame([(next(iter(corpus.docs)), "no such notice", "same")], "notice_id_a string, notice_id_b string, label string")
    with pytest.raises(PySparkException, match="unknown notice"):
        N.attach(pairs, N.notice_features(spark, corpus.path), ["shingles_5"]).collect()


@pytest.mark.parametrize("name", ["odd", "sf0.01", "sf0.001"])
def test_classifier_keeps_up_with_the_best_threshold(spark, name):
    path = os.path.join(data_root(), name)
    best = max(r.accuracy for r in N.threshold_sweep(spark, path).collect())
    rows = N.learned_pair_classifier(spark, path).collect()
    assert mean(r.label == r.predicted for r in rows) >= best - 0.02

"""Turn repair, SimHash groups and fill-in-the-middle against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tillscope.llm import fill_middle, simhash, turn_repair
from tillscope.llm.text_arrays import Texts

ORDERLY = re.compile(r"(s?(ua)+)?")


def cheapest_by_trial(signature: str) -> tuple[int, str]:
    """Tries every edit of every turn, with up to two turns inserted at each place."""
    inserts = [(3 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    options = []
    for letter in signature:
        role, extra = letter.lower(), 3 * letter.isupper()
        kept = [] if role == "x" else [(extra, "K", role), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options += [inserts, [(4, "D", ""), *kept]]
    found = []
    for edits in itertools.product(*options, inserts):
        if ORDERLY.fullmatch("".join(roles for *_, roles in edits)):
            found.append((sum(cost for cost, *_ in edits), "".join(letters for _, letters, _ in edits)))
    return min(found)


def test_repairs_are_the_cheapest_of_all():
    signatures = ["".join(x) for n in range(3) for x in itertools.product("suaoxUA", repeat=n)]
    signatures += ["".join(random.Random(k).choices("suaoxSUAO", k=3)) for k in range(8)]
    automaton = turn_repair.SuffixAutomaton()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert automaton.solve(signature) == cheapest_by_trial(signature), signature


#: Made-up conversations: orderly, with faults of every kind, of one turn number, null in every column, and without any id.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, 0, "user", "Why"), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 5, "assistant", " \n"), (2, 6, "assistant", "So.\t"),
    (3, None, None, None), (3, None, "user", "é!"), (4, 0, "tool", "Done."), (4, 1, "assistant", "x" * 9000), (None, 0, "assistant", "Nobody."), (5, 7, "user", ""),
]


def test_reports_and_repaired_turns(spark):
    table = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "'clash' AS edits", "1 AS place").repartition(3)
    report = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (3, 1, 1, 1, 3, 12, "DKDDK", digest("user:Why?", "assistant:So.\t")),
        3: (0, 1, 0, 0, 1, 7, "DKI", digest("user:é!", "assistant:")),
        4: (0, 0, 0, 1, 1, 6, "RK", digest("user:Done.", "assistant:" + "x" * 9000)),
        5: (0, 1, 0, 0, 0, 4, "D", digest()),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Nobody.")),
    }
    assert turn_repair.repair_report(table.where("false")).count() == 0


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_within(prints: dict, bits: int) -> dict:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= bits:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_fingerprints_of_texts(documents, empty, with_repeats):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    group = groups_within(prints, 4)
    found = {(r.id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.link_fingerprints(documents).collect()}
    assert found == {(k, prints[k], group[k]) for k in texts}
    assert simhash.link_fingerprints(empty).count() == 0 and simhash.link_fingerprints(with_repeats).count() == with_repeats.count()


@pytest.mark.parametrize("held", [simhash.CELL_VARIANTS, 20_000])
def test_links_reach_all_fingerprints_four_bits_apart(spark, monkeypatch, held):
    monkeypatch.setattr(simhash, "CELL_VARIANTS", held)  # small cells are many, and crowded ones are sliced
    rng = random.Random(8)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for distance in (1, 2, 3, 4, 4, 4, 5, 5, 6):
        for k in range(12):
            prints.append(prints[k] ^ sum(1 << b for b in rng.sample(range(64), distance)))
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.meeting_links(spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint bigint, id bigint")).collect()
    near = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4}
    group = {k: k for k in range(len(prints))}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == groups_within(dict(enumerate(prints)), 4) and len(near) > len(links) / 20


def test_wavelet_ranks():
    values = np.random.default_rng(2).integers(0, 6, 1000).astype(np.uint8)
    matrix = fill_middle.WaveletMatrix(values)
    at = np.arange(1001)
    for value in range(8):
        assert (matrix.rank(value, at) == np.concatenate(([0], np.cumsum(values == value)))).all()
    assert fill_middle.WaveletMatrix(values[:0]).rank(1, np.zeros(1, int)) == [0]


def brute_fill(key: object, text: str) -> tuple:
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    first, second = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return key, len(tokens), "plain", None, None, text
    if d % 100 < 80:
        return key, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_brute_force_and_texts_can_be_restored(spark, documents, empty, with_repeats):
    marked = spark.createDataFrame([(k, t) for k, t in enumerate([" a<P> b", "<<S ><M", "<S", "a\n\nb \t", "日本 é\x1c語 ", "\x0b"] * 20, 1000)], "doc_id bigint, text string")
    for table in (documents.select("doc_id", "text").unionByName(marked), with_repeats):
        texts = defaultdict(list)
        for row in table.collect():
            texts[row.doc_id].append(row.text or "")
        filled = fill_middle.fill_in_middle(table)
        rows = [tuple(r) for r in filled.collect()]
        assert sorted(map(repr, rows)) == sorted(repr(brute_fill(k, t)) for k, some in texts.items() for t in some)
        assert {r[2] for r in rows} == {"plain", "psm", "spm"}
        restored = sorted(r.restored_sha256 for r in fill_middle.read_back(filled).collect())
        assert restored == sorted(hashlib.sha256(t.encode()).hexdigest() for some in texts.values() for t in some)
    assert fill_middle.fill_in_middle(empty).count() == 0


def test_words_are_found_in_each_text_alone():
    words = fill_middle.Words(Texts(pa.array(["a b", "", " ", None, "c "])))
    assert words.counts().tolist() == [2, 0, 1, 0, 2] and words.after(np.array([1, 0, 1, 0, 2])).tolist() == [1, 3, 4, 4, 6]

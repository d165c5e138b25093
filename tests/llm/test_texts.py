"""Operators that judge each text: language, quality, line rules and secrets."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillscope.llm import language_id, line_rules, quality_model, secrets
from tillscope.llm.text_arrays import Texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["ren", "dür", "vash", "ist"]}


def babble(language: str, seed: int, words: int = 30) -> str:
    """Made-up text of a made-up language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart_on_texts_not_trained_on():
    model = language_id.train({x: [babble(x, k) for k in range(20)] for x in SYLLABLES})
    for language in SYLLABLES:
        names, scores = language_id.predict(pa.array([babble(language, k) for k in range(100, 150)]), model)
        assert names == [language] * 50 and scores.min() > 0.99


def test_code_lengths_are_those_of_the_context_tree(monkeypatch):
    """Each byte's cost, found again by walking the contexts in a dictionary."""
    sample, text = babble("aa", 1), babble("aa", 2) + "!? new"
    model = language_id.train({"aa": [sample]})
    symbols = list(b"   " + sample.encode())
    counts: dict[tuple, Counter] = {}
    for k in range(3, len(symbols)):
        for order in range(4):
            counts.setdefault(tuple(symbols[k - order : k]), Counter())[symbols[k]] += 1

    def cost(context: tuple, symbol: int) -> float:
        found = counts.get(context)
        if found is None:
            return cost(context[1:], symbol)
        total = found.total() + len(found)
        if found[symbol]:
            return -np.log2(found[symbol] / total)
        return np.log2(total / len(found)) + (cost(context[1:], symbol) if context else 8)

    coded = list(b"   " + text.encode())
    want = sum(cost(tuple(coded[k - 3 : k]), coded[k]) for k in range(3, len(coded)))
    assert abs(language_id.code_lengths(Texts(pa.array([text])), model)[0, 0] - want) < len(text) / 128
    monkeypatch.setattr(language_id, "_BLOCK", 7)
    lengths = language_id.code_lengths(Texts(pa.array(["", text, None, text, "a"])), model)[:, 0]
    assert lengths[0] == lengths[2] == 0 < lengths[4] and abs(lengths[1] - want) < len(text) / 128 and lengths[1] == lengths[3]


def test_scripts_of_rare_bytes_are_told_apart():
    """Languages that differ only in letters of a few per cent of the training text."""
    common = [babble("aa", k, 200) for k in range(20)]
    rare = {"ka": "თბილისი", "hy": "Երևան", "uk": "їжак і ґава", "ru": "ёжик ы съел"}
    model = language_id.train({x: [f"{t} {w}" for t in common] for x, w in rare.items()})
    assert language_id.predict(pa.array(list(rare.values())), model)[0] == list(rare)


def test_languages_without_text_and_models_without_languages():
    model = language_id.train({"aa": ["", None], "bb": []})
    assert language_id.predict(pa.array(["abc", ""]), model)[0] == ["aa", "und"]
    assert language_id.predict(pa.array(["abc"]), language_id.train({}))[0] == ["und"]


def test_undetermined_texts_and_unlabelled_tables(spark, documents, empty):
    model = language_id.learn_languages(documents)
    found = {r.doc_id: r.f for r in documents.select("doc_id", F.col("text"), language_id.language_of(spark, F.col("text"), model).alias("f")).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all((found[k].lang == "und") == (not any(map(str.isalpha, t or ""))) and 0 <= found[k].score <= 1 for k, t in texts.items())
    assert language_id.keep_known_languages(documents).columns == documents.columns
    assert language_id.keep_known_languages(empty).count() == 0
    lettered = {k for k, t in texts.items() if any(map(str.isalpha, t or ""))}
    labels = {r.doc_id: r.lang for r in documents.collect()}
    named = {r.doc_id: r.lang for r in language_id.keep_known_languages(documents).collect()}
    assert named == {k: labels[k] or found[k].lang for k in lettered}
    for table in (documents, documents.withColumn("lang", F.lit(None).cast("string"))):
        assert {r.doc_id for r in language_id.keep_known_languages(table).collect()} == lettered


def test_line_counts_match_brute_force(spark, documents):
    found = documents.select("doc_id", "text", line_rules.line_quality(spark, F.col("text")).alias("f")).collect()
    for _, text, f in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert tuple(f)[:5] == want
        assert f.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (f.base_failed and f.kept)


def test_documents_of_menus_symbols_and_boilerplate_are_rejected(spark):
    prose = "A quiet river runs past the old mill, and nobody has asked it why."
    rows = [("good", f"{prose}\nIt was told once.\nSomewhere a winter garden keeps its copper light until spring."), ("menu", " | ".join(["Home", "News", "About"] * 9)),
            ("symbols", "buy### now$$$ &&& " * 4 + prose), ("notice", f"Subscribe to our newsletter, {prose}\nAll rights reserved by the old mill and company.")]
    found = {k: f.kept for k, f in spark.createDataFrame(rows, "k string, text string").select("k", line_rules.line_quality(spark, F.col("text"))).collect()}
    assert found == {"good": True, "menu": False, "symbols": False, "notice": False}


def clean_by_line(text: str) -> str:
    """The line rules, applied to one line after another."""
    seen, staying = set(), []
    for line in text.split("\n"):
        words = re.findall(r"[^\x20\x09-\x0D]+", line)
        again = bool(words) and line in seen
        seen.add(line)
        open_end = len(words) >= 12 and words[-1][-1].isascii() and words[-1][-1] not in ".!?:;\"')]}"
        symbols, bars = (sum(c in kind for c in line) for kind in ("#*$%&|<>", "|<>"))
        phrase = any(p.decode() in line.lower() for p in line_rules.BOILERPLATE)
        if not words or not (again or open_end or phrase or symbols > 0.5 * len(words) or bars > max(1, 0.25 * len(words))):
            staying.append(line)
    return "\n".join(staying)


def test_cleaned_texts_have_lost_exactly_their_failing_lines(spark, documents, empty):
    """Pages made up of good and bad lines in any order; two neighbours make a stock phrase only together."""
    rng = random.Random(3)
    lines = ["A quiet river runs past the old mill.", "Home | News | About | More", "Größe, 日本語.", "", " ", "### $$$", "All Rights Reserved.", "word " * 12 + "end", "\r"]
    pages = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(400)] + ["Nobody has to click ", "here or there.", "", None]
    table = spark.createDataFrame([(p,) for p in pages], "text string").coalesce(1).unionByName(documents.select("text"))
    found = table.select("text", line_rules.line_quality(spark, F.col("text"))["cleaned"].alias("cleaned")).collect()
    assert len(found) == len(pages) + documents.count()
    for text, cleaned in found:
        assert cleaned == (None if text is None else clean_by_line(text))
    assert empty.select(line_rules.line_quality(spark, F.col("text"))).count() == 0


def test_quality_network_learns_and_covers_whole_texts():
    good = [babble("aa", k, 80).encode() for k in range(60)]
    bad = [babble("aa", k, 80).replace(" ", "### ").encode() for k in range(60)]
    model = quality_model.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    scores = quality_model.score(Texts(pa.array([t.decode() for t in good[40:] + bad[40:]])), model)
    assert (scores[:20] > 0.5).all() and (scores[20:] < 0.5).all()
    late = babble("aa", 1, 300) + " " + bad[0].decode() * 20
    assert quality_model.score(Texts(pa.array([late])), model)[0] < 0.5
    together = quality_model.score(Texts(pa.array(["", "a", late, None])), model)
    assert np.allclose(together, [quality_model.score(Texts(pa.array([x], pa.string())), model)[0] for x in ("", "a", late, None)], atol=1e-5)


def test_quality_of_odd_tables(spark, documents, empty):
    labels = documents.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality")
    for labelled in (labels, labels.where("false"), labels.where("quality = 1")):
        scores = documents.select(quality_model.quality_of(spark, F.col("text"), quality_model.learn_quality(labelled, documents))).collect()
        assert all(0 <= row[0] <= 1 for row in scores)
    assert empty.select(quality_model.quality_of(spark, F.col("text"), quality_model.learn_quality(labels, empty))).count() == 0


def test_secrets_owned_by_one_and_copied_by_many(spark, empty):
    """All credentials here are made up."""
    mine, example, key = "Zx9kQ2mVt7LpR4sWb8Yc", "Ab3dEf6hIj9kLm2nOp5q", "AKIA" + "Q7" * 8
    rows = [(1, f"use {mine} and password: 'hunter2hunter2'", "a"), (2, f"see {example} or {key}", "a"), (3, f"{example}.", "b"), (4, example, "c"), (5, None, None), (6, "token = short", "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r.id: ([(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans], r.n_owned, r.n_copied) for r in secrets.find_secrets(table).collect()}
    assert found == {
        1: ([("owned", 4, 24), ("assign", 29, 54)], 2, 0), 2: ([("access", 28, 48)], 1, 1), 3: ([], 0, 1), 4: ([], 0, 1), 5: ([], 0, 0), 6: ([], 0, 0),
    }
    assert secrets.find_secrets(empty).count() == 0


def test_a_value_in_many_repositories_is_an_example_whoever_owns_it(spark):
    """All credentials here are made up."""
    mine, example = "Zx9kQ2mVt7LpR4sWb8Yc", "Ab3dEf6hIj9kLm2nOp5q"
    rows = [(k, f"{example} {mine}" if k < 2 else example, None if k % 2 else "a") for k in range(secrets.WIDE_REPOSITORIES)]
    found = {r.id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert [(found[k].n_owned, found[k].n_copied, found[k].most_repositories, found[k].most_owners) for k in (0, 2)] == [(1, 1, 20, 1), (0, 1, 20, 1)]


def test_pattern_spans_match_brute_force():
    """Random strings of the patterns' own parts."""
    rng = random.Random(9)
    parts = ["password", "Api_Key", "token", "apikey", "=", ":", " ", '"', "'", "\n", "AKIA", "Q7" * 7, "0123456789abcdef", "ff", "x" * 12, "+/", ".", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = []
        for kind, pattern, group, least in (
            (0, r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?(?P<v>[A-Za-z0-9+/_.=-]+)""", "v", 12), (1, r"(?P<v>AKIA[A-Z0-9]+)", "v", 18), (2, r"(?P<v>[0-9a-f]+)", "v", 16),
        ):
            at = 0
            while at < len(text):
                match = re.compile(pattern).match(text, at)
                if match and len(match[group]) >= least:
                    want.append((match.start(), kind, match.end()))
                at = match.end() if match else at + 1
        assert [span[:3] for span in secrets.pattern_spans(text)] == sorted(want)

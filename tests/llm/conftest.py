"""Small made-up corpora for the corpus operators, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the of and river stone cloud light paper quiet winter garden signal copper velvet harbour".split()
#: Names that the operators use themselves; a table may have such columns too.
CLASHING = ("id", "row", "size", "digest", "salt", "head", "least", "total", "copies", "copy", "rate", "states", "gone", "kept", "found")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(words)).capitalize() + "."


def made_up_texts() -> list[str | None]:
    """Plain texts, copies, near copies, a shared passage, and odd ones: null, empty, blank, symbols, one long word, very long."""
    rng = random.Random(5)
    base = [" ".join(sentence(rng, rng.randint(5, 40)) for _ in range(4)) for _ in range(30)]
    passage = sentence(rng, 60)
    near = [base[0].replace(base[0].split()[k], "changed", 1) for k in (3, 9, 20)]
    spaced = [base[1].replace(" ", "\n\t", 2), base[1] + " ", base[1]]
    shared = [f"{sentence(rng, 9)} {passage} {sentence(rng, 7)}" for _ in range(5)]
    odd = [None, None, "", "", " \n\t ", "1234 5678", "###", "a", "a b", "a b c d", "x" * 5000, "ab " * 4000, "é́ ßtraße 日本語 😀", "\x00\x1f a\x1cb"]
    return [*base, *near, *spaced, *shared, *odd, sentence(rng, 20_000)]


@pytest.fixture(scope="session")
def documents(spark):
    texts = made_up_texts()
    rows = [(k, t, [None, "en", "fr"][k % 3], [None, "a", "b", "b"][k % 4], None if t is None else len(t)) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(5)
    return table.selectExpr("*", *[f"'clash' AS {name}" for name in CLASHING]).cache()


@pytest.fixture(scope="session")
def empty(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def with_repeats(documents):
    """Rows repeated exactly, and one without an id."""
    nameless = documents.where("doc_id = 2").selectExpr("CAST(NULL AS bigint) AS doc_id", *documents.columns[1:])
    return documents.unionByName(documents.where("doc_id < 4")).unionByName(nameless)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

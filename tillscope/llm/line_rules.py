"""Line-first quality rules: clean a text line by line, then reject it if too much is gone.

Three rules judge each line. Punctuation: a sentence ends in a terminal mark
and is not strewn with symbols. Navigation: menus are short items between bars
or arrows. Boilerplate: stock phrases of web pages, and lines that repeat an
earlier one. Failing lines are removed; the document is rejected when they held
more than ``MAX_LOST`` of its word characters.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.text_arrays import SPACES, U64, Texts, chunks, mix, sums_between, window_hashes
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

#: A document losing more than this share of its word characters is rejected.
MAX_LOST = 0.5
#: Most symbols and most separators that a line may have for each of its words.
MAX_SYMBOLS_PER_WORD = 0.5
MAX_BARS_PER_WORD = 0.25
#: Lines of fewer words need no terminal mark: headings, names, dates.
SENTENCE_WORDS = 12
#: Words per window when looking for repetition, and the share of repeated words that fails a document outright.
WINDOW = 5
MAX_REPEATED_PERCENT = 20
MIN_WORDS = 10

SYMBOLS = b"#*$%&|<>"
BARS = b"|<>"
TERMINAL = b".!?:;\"')]}"
BOILERPLATE = (
    b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of use", b"terms of service", b"use of cookies",
    b"enable javascript", b"subscribe to our newsletter", b"sign up for our", b"click here", b"lorem ipsum",
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _flags(values: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(values)] = True
    return flags


_SYMBOL, _BAR, _TERMINAL = _flags(SYMBOLS), _flags(BARS), _flags(TERMINAL)
_PHRASE = re.compile(b"|".join(map(re.escape, BOILERPLATE)))
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _earlier_equal(keys: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def measure(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text with ``lost``, its word characters on lines that fail a rule; and starts and ends of those lines."""
    starts, ends, firsts = texts.words()
    n_words = np.diff(firsts)
    letters = (~SPACES[texts.data]) & ((texts.data & 0xC0) != 0x80)
    out = {"n_words": n_words, "word_chars": texts.per_text(letters), "n_symbols": texts.per_text(_SYMBOL[texts.data])}
    of_text = mix(np.arange(1, len(texts) + 1, dtype=U64))

    hashes, at = window_hashes(texts.span_hashes(starts, ends), firsts, WINDOW)
    whole = np.repeat(n_words, np.where(n_words >= WINDOW, n_words - WINDOW + 1, np.minimum(n_words, 1))) >= WINDOW
    hashes, at = hashes[whole], at[whole]
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    _, kind, times = np.unique(hashes ^ of_text[text_of_word[at]], return_inverse=True, return_counts=True)
    covered = np.zeros(len(starts) + 1, np.int64)
    repeated = at[times[kind] > 1]
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    out["n_repeat_words"] = sums_between(np.cumsum(covered)[:-1] > 0, firsts[:-1], firsts[1:])

    starts_l, ends_l, firsts_l = texts.lines()
    words_before = np.searchsorted(starts, starts_l)
    words = np.searchsorted(starts, ends_l) - words_before
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(firsts_l))
    keep = words > 0
    starts_l, ends_l, words, words_before, text_of_line = (x[keep] for x in (starts_l, ends_l, words, words_before, text_of_line))
    again = _earlier_equal(texts.span_hashes(starts_l, ends_l) ^ of_text[text_of_line])
    out["n_dup_lines"] = np.bincount(text_of_line, again, len(texts)).astype(np.int64)

    last = texts.data[ends[words_before + words - 1] - 1] if len(words) else np.zeros(0, np.uint8)
    symbols, bars = (sums_between(x[texts.data], starts_l, ends_l) for x in (_SYMBOL, _BAR))
    unpunctuated = (words >= SENTENCE_WORDS) & ~_TERMINAL[last] & (last < 0x80)
    fails = again | unpunctuated | (symbols > MAX_SYMBOLS_PER_WORD * words) | (bars > np.maximum(1, MAX_BARS_PER_WORD * words))
    lower = texts.data.tobytes().translate(_LOWER)
    phrases = [m.start() for first, end in pairwise(texts.offsets.tolist()) for m in _PHRASE.finditer(lower, first, end)]
    if phrases and len(starts_l):
        line = np.searchsorted(starts_l, phrases, "right") - 1
        fails[line[line >= 0]] = True
    out["lost"] = np.bincount(text_of_line, sums_between(letters, starts_l, ends_l) * fails, len(texts)).astype(np.int64)
    return out, starts_l[fails], ends_l[fails]


def without_lines(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts without the given lines; the lines that stay are joined by single newlines as before."""
    n = len(texts.data)
    change = np.zeros(n + 2, np.int8)
    change[starts] += 1
    # A line goes with the newline after it, if its text has one there.
    last = np.isin(ends, texts.offsets)
    np.add.at(change, ends + ~last, -1)
    keep = np.cumsum(change[:n], dtype=np.int8) == 0
    # Where the last line went, the newline before it would be left over.
    text = np.searchsorted(texts.offsets, ends[last], "left") - 1
    staying = np.flatnonzero(keep)
    before = np.searchsorted(staying, texts.offsets[text + 1]) - 1
    found = before >= np.searchsorted(staying, texts.offsets[text])
    keep[staying[before[found]]] = False
    offsets = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))[texts.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[keep])])


def line_quality(spark: SparkSession, text: Column) -> Column:
    """A struct of ``COUNTS``, ``lost``, ``base_failed``, ``kept`` and ``cleaned`` for whole texts.

    ``cleaned`` is the text without its failing lines, also where the document
    is rejected; null stays null. The counts are those of the whole text.
    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in windows that repeat. Null and
    empty texts have zero counts and fail.
    """
    ship_package(spark)
    numbers = (*COUNTS, "lost")
    kind = ", ".join([*(f"{x} bigint" for x in numbers), "base_failed boolean", "kept boolean", "cleaned string"])

    @F.arrow_udf(f"struct<{kind}>")
    def judge(texts: pa.Array) -> pa.Array:
        parts, cleaned = [], []
        for a, b in chunks(texts):
            part = texts.slice(a, b - a)
            flat = Texts(part)
            counts, *failing = measure(flat)
            parts.append(counts)
            cleaned.append(pc.if_else(part.is_valid(), without_lines(flat, *failing).cast(texts.type), None))
        found = {x: np.concatenate([p[x] for p in parts] or [np.zeros(0, np.int64)]).astype(np.int64) for x in numbers}
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        kept = ~failed & (found["lost"] <= MAX_LOST * found["word_chars"])
        columns = [*map(pa.array, found.values()), pa.array(failed), pa.array(kept), pa.concat_arrays([texts.slice(0, 0), *cleaned])]
        return pa.StructArray.from_arrays(columns, [*numbers, "base_failed", "kept", "cleaned"])

    return judge(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without its failing lines, with counts and verdict of the line rules."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", line_quality(spark, F.col("text")).alias("found"))
    return found.select("doc_id", *[F.col(f"found.{x}").alias(x) for x in (*COUNTS, "base_failed", "kept", "lost", "cleaned")])

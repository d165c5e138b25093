"""Rearrange texts so that a model learns to fill in their middle.

Cuts fall between words. They are found by a wavelet matrix over the classes of
all bytes: counts of word ends and of characters before any place are sums of
rank queries, and bisection on them locates a cut, for many texts at once and
without splitting any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.text_arrays import SPACES, U64, Texts, columns_of
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Classes of bytes: white space; a character's first byte and its further bytes within a word; the same at a
# word's end; and the end of white space that closes a text.
_SPACE, _FIRST, _FURTHER, _LAST_FIRST, _LAST_FURTHER, _LAST_SPACE = range(6)
_ENDS = (_LAST_FIRST, _LAST_FURTHER, _LAST_SPACE)
_NO_CHARACTER = (_FURTHER, _LAST_FURTHER)


class Bits:
    """Packed bits with the number of ones before each 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = at >> 6
        below = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers, stored bit by bit, that counts any of them before any place."""

    def __init__(self, values: np.ndarray, bits: int = 3):
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(values) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each place."""
        start, at = np.zeros(1, np.int64), np.asarray(at, np.int64)
        for bit, ones, zeros in self.levels:
            if value >> bit & 1:
                start, at = zeros + ones.rank(start), zeros + ones.rank(at)
            else:
                start, at = start - ones.rank(start), at - ones.rank(at)
        return at - start


class Words:
    """Counts and places of words in several texts; a word includes the white space before it, and closing white space is one too."""

    def __init__(self, texts: Texts):
        inside = ~SPACES[texts.data]
        last = np.zeros(len(inside) + 1, bool)
        last[texts.offsets] = True
        last = last[1:]
        classes = np.full(len(inside), _SPACE, np.uint8)
        classes[inside] = _FIRST
        classes[inside & (last | np.append(~inside, True)[1:])] = _LAST_FIRST
        classes += (texts.data & 0xC0) == 0x80
        classes[last & ~inside] = _LAST_SPACE
        self.offsets = texts.offsets
        self.matrix = WaveletMatrix(classes)

    def ended(self, at: np.ndarray) -> np.ndarray:
        """Words that end before each place, counted over all texts."""
        return sum(self.matrix.rank(c, at) for c in _ENDS)

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code points in each range of bytes."""
        further = lambda at: sum(self.matrix.rank(c, at) for c in _NO_CHARACTER)
        return ends - starts - further(ends) + further(starts)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.ended(self.offsets))

    def after(self, words: np.ndarray) -> np.ndarray:
        """The place in each text after so many of its words."""
        wanted = self.ended(self.offsets[:-1]) + words
        low, high = self.offsets[:-1].copy(), self.offsets[1:].copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.ended(middle) >= wanted
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


class Share(NamedTuple):
    """Percent of texts that are rearranged, of these the percent that start with their suffix, and the seed of the draws."""

    filled: int = 50
    suffix_first: int = 80
    seed: int = 42


def draws(key: object, seed: int) -> list[int]:
    """Four numbers fixed by a document's key."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def arrange(prefix: bytes, middle: bytes, suffix: bytes, form: str) -> bytes:
    """The parts in the order of ``form`` (psm or spm), each after its mark."""
    first, second = (PREFIX + prefix, SUFFIX + suffix) if form == "psm" else (SUFFIX + suffix, PREFIX + prefix)
    return first + second + MIDDLE + middle


def restore(output: bytes, form: str) -> bytes:
    """The text that ``output`` was made from."""
    if form == "plain":
        return output
    parts, _, middle = output.partition(MIDDLE)
    first, _, second = parts[len(PREFIX) :].partition(SUFFIX if form == "psm" else PREFIX)
    return first + middle + second if form == "psm" else second + middle + first


FILLED_SCHEMA = "id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: Share = Share()) -> DataFrame:
    """Each document's text for training, as rows of ``FILLED_SCHEMA``.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle)
    or ``spm`` (suffix first); ``n`` counts the words, at whose ends the text is
    cut in two places. Form and cuts are drawn from the id, so reruns agree and
    rows of equal id are cut alike. Empty texts and those that contain a mark
    stay plain, so ``restore`` is always exact. Null texts count as empty.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columns_of(batches, "text"):
            texts = Texts(batch.column(1))
            words = Words(texts)
            drawn = np.array([draws(key, share.seed) for key in batch.column(0).to_pylist()], np.int64).reshape(-1, 4)
            counts = words.counts()
            cuts = np.sort(drawn[:, :2] % (counts[:, None] + 1), axis=1)
            first, second = words.after(cuts[:, 0]), words.after(cuts[:, 1])
            sizes = [words.characters(texts.offsets[:-1], first), words.characters(first, second)]
            forms, outputs = [], []
            for k, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                text = texts.data[a:b].tobytes()
                plain = not text or drawn[k, 2] % 100 >= share.filled or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
                forms.append("plain" if plain else "spm" if drawn[k, 3] % 100 < share.suffix_first else "psm")
                outputs.append(text if plain else arrange(text[: first[k] - a], text[first[k] - a : second[k] - a], text[second[k] - a :], forms[-1]))
            kept = np.array([form == "plain" for form in forms], bool)
            columns = [batch.column(0), pa.array(counts), pa.array(forms, pa.string()), *(pa.array(x, mask=kept) for x in sizes), pa.array(outputs, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in FILLED_SCHEMA.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, FILLED_SCHEMA)


def read_back(filled: DataFrame) -> DataFrame:
    """``filled`` with digests of each output, and of the text restored from it, in place of the output."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = [x.encode() for x in batch.column("output").to_pylist()]
            restored = map(restore, outputs, batch.column("form").to_pylist())
            digests = [pa.array([hashlib.sha256(x).hexdigest() for x in some], pa.string()) for some in (outputs, restored)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *digests], [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    return filled.mapInArrow(run, FILLED_SCHEMA.replace("output string", "output_sha256 string, restored_sha256 string"))


def document_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how its text was rearranged, with digests of the output and of the text restored from it."""
    return read_back(fill_in_middle(read_table(spark, data_dir, "documents"))).withColumnRenamed("id", "doc_id")

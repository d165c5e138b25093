"""Remove long passages that occur more than once in a corpus, by a depth-limited radix sort of suffixes.

The suffixes of all texts are told apart only as far as ``WINDOW`` bytes, most
significant digit first, and those alone in their group leave the sort:

1. By a first digit of ``DIGIT`` bytes. Not every suffix takes part: of each
   window, the position whose digit hashes lowest leads it, so equal windows
   have equal leaders at equal places, and one leader serves some 40 windows.
2. By all bytes that a leader's windows span. Where these repeat as a whole,
   every window in them does; inside long copies that settles everything.
3. For leaders whose digit repeats but not the whole, at the edges of copies,
   by each single window. Groups of equal windows are the repeated passages.

Digits travel as 64-bit hashes. Copies are counted, never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.stored import stored
from tillscope.llm.text_arrays import U64, Texts, columns_of, mix
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

#: Bytes that have to repeat, and how many of them the first digit has.
WINDOW = 200
DIGIT = 104
#: What the sort found out about a leader that does not repeat as a whole, or that stands for those that do.
ALONE, OPEN, SAMPLE = range(3)
_PLACE_BITS = 28


class Anchors(NamedTuple):
    """Suffixes that stand for all windows: ``first`` to ``last`` are the starts of the windows led by each."""

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    digit: np.ndarray
    whole: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchors(texts: Texts, window: int = WINDOW, digit: int = DIGIT) -> Anchors:
    """The suffix that leads each window: the one in it whose first digit hashes lowest, so equal windows agree on it."""
    n = len(texts.data)
    if n < window:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, none.astype(U64), none.astype(U64))
    starts = np.arange(n - digit + 1)
    digits = texts.span_hashes(starts, starts + digit)
    bits = U64(max(_PLACE_BITS, int(n).bit_length()))
    lowest = sliding_minimum((digits >> bits << bits) | starts.astype(U64), window - digit + 1) & ((U64(1) << bits) - U64(1))
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(lowest)]
    inside = np.flatnonzero(np.arange(len(lowest)) + window <= ends)
    lead = lowest[inside].astype(np.int64)
    change = np.flatnonzero((np.diff(lead) != 0) | (np.diff(inside) != 1)) + 1
    begin = np.concatenate(([0], change)) if len(inside) else change
    finish = np.concatenate((change, [len(inside)])) - 1 if len(inside) else change
    at, first, last = lead[begin], inside[begin], inside[finish]
    whole = texts.span_hashes(first, last + window) ^ (at - first).astype(U64)
    text = np.searchsorted(texts.offsets, at, "right") - 1
    return Anchors(text, at, first, last, digits[at], whole)


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columns_of(batches, "text"):
        found = anchors(texts := Texts(batch.column(1)))
        # Equal leaders of a chunk travel as one row with their number, so lines repeated everywhere stay light.
        _, kept, copies = np.unique(mix(found.digit) ^ found.whole, return_index=True, return_counts=True)
        text, at = found.text[kept], found.at[kept]
        columns = [batch.column(0).take(pa.array(text)), pa.array((at - texts.offsets[text]).astype(np.int32))]
        digits = [pa.array(x[kept].view(np.int64)) for x in (found.digit, found.whole)]
        yield pa.RecordBatch.from_arrays([*columns, *digits, pa.array(copies.astype(np.int64))], ["id", "at", "digit", "whole", "copies"])


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of lists, and the row of each."""
    rows = pc.list_parent_indices(column).to_numpy(zero_copy_only=False).astype(np.int64)
    return rows, pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.int64)


def _states(texts: Texts, found: Anchors, column: pa.Array) -> np.ndarray:
    """For each leader, its entry in the lists of leaders that did not repeat as a whole; -1 where it has none."""
    rows, codes = _listed(column)
    places = texts.offsets[rows] + codes // 4
    order = np.argsort(places)
    places, codes = np.append(places[order], -1), np.append(codes[order] % 4, -1)
    at = np.searchsorted(places[:-1], found.at)
    return np.where(places[at] == found.at, codes[at], -1)


def _each_window(found: Anchors, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of the chosen leaders, and their texts."""
    sizes = (found.last - found.first + 1)[chosen]
    starts = np.repeat(found.first[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return starts, np.repeat(found.text[chosen], sizes)


def _edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columns_of(batches, "text"):
        texts = Texts(batch.column(1))
        found = anchors(texts)
        starts, rows = _each_window(found, _states(texts, found, batch.column(2)) >= OPEN)
        hashes = texts.span_hashes(starts, starts + WINDOW).view(np.int64)
        columns = [pa.array(hashes), batch.column(0).take(pa.array(rows)), pa.array((starts - texts.offsets[rows]).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["passage", "id", "start"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columns_of(batches, "text"):
        texts = Texts(batch.column(1))
        found = anchors(texts)
        state = _states(texts, found, batch.column(2))
        whole = (state == -1) | (state == SAMPLE)
        starts, _ = _each_window(found, state == OPEN)
        rows, alone = _listed(batch.column(3))
        starts = starts[~np.isin(starts, texts.offsets[rows] + alone)]
        edges = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(edges, np.concatenate((found.first[whole], starts)), 1)
        np.add.at(edges, np.concatenate((found.last[whole], starts)) + WINDOW, -1)
        removed = np.cumsum(edges)[:-1] > 0
        spans = np.diff(texts._runs(removed)[2])
        counts = texts.per_text(removed)
        ends = texts.offsets - np.concatenate(([0], np.cumsum(counts)))
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(texts.data[~removed].tobytes())])
        columns = [batch.column(0), kept.cast(pa.binary()), pa.array(np.diff(texts.offsets)), pa.array(counts), pa.array(spans.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def listed_leaders(leaders: DataFrame) -> DataFrame:
    """``id, at, state`` of the leaders that did not repeat as a whole, and one of each repeated kind that shares a digit with such.

    Kinds are counted before they are shuffled and digits after that, so a
    passage that very many texts hold never meets in one task; the join is of
    two stored tables, whose largest digits Spark can split.
    """
    kinds = stored(
        leaders.groupBy("digit", "whole").agg(F.sum("copies").alias("equal"), F.min("id").alias("id"), F.min_by("at", "id").alias("at")), "suffix-kinds"
    )
    digits = kinds.groupBy("digit").agg(F.sum("equal").alias("alike"), F.max(F.col("equal") == 1).alias("any_open"))
    shared = stored(digits.where(F.col("any_open") & (F.col("alike") > 1)).select("digit", F.lit(True).alias("shared")), "suffix-digits")
    state = F.when(F.col("equal") > 1, SAMPLE).when(F.col("shared"), OPEN).otherwise(ALONE)
    return kinds.join(shared, "digit", "left").where((F.col("equal") == 1) | F.col("shared")).select("id", "at", state.alias("state"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    Every byte goes that lies in a ``WINDOW``-byte string which also starts
    anywhere else, in the same text or another, overlaps included; all texts
    are judged as they came in. Null texts count as empty, and texts shorter
    than the window stay whole. Ids must be unique but for rows repeated
    exactly, which are copies of each other; a null id may occur once.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 62))).alias("id"), F.col(text_col).alias("text"))
    leaders = texts.mapInArrow(_leaders, "id bigint, at int, digit bigint, whole bigint, copies bigint")
    states = stored(listed_leaders(leaders).groupBy("id").agg(F.collect_list(F.col("at").cast("long") * 4 + F.col("state")).alias("states")), "suffix-groups")
    with_states = texts.join(states, "id", "left").select("id", "text", F.coalesce("states", F.array().cast("array<bigint>")).alias("states"))
    passages = with_states.mapInArrow(_edge_windows, "passage bigint, id bigint, start int")
    once = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("id"), F.min("start").alias("start")).where("times = 1")
    alone = once.groupBy("id").agg(F.collect_list("start").alias("alone"))
    complete = with_states.join(alone, "id", "left").select("id", "text", "states", F.coalesce("alone", F.array().cast("array<int>")).alias("alone"))
    return complete.mapInArrow(_without_repeats, "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that the corpus repeats."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

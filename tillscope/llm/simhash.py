"""Link documents by SimHash fingerprints, meeting in the middle between them.

Two fingerprints that differ in at most four bits both lie within two bits of
some value between them. So every fingerprint emits all variants within two
bits, and those that share a variant are linked. Variants never travel: their
leading bits name a cell, fingerprints are sent to the cells that their variants
fall into, and the variants are written out and sorted there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.stored import stored
from tillscope.llm.text_arrays import U64, columns_of, mix
from tillscope.operators.components import connected_components
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

#: Words of a shingle, and the seed of its hash.
SHINGLE_WORDS = 4
SEED = 42
#: Bits that a variant may differ by; fingerprints are linked at twice as many.
FLIPS = 2
#: Variants that a task holds at a time.
CELL_VARIANTS = 4_000_000
#: Shingles hashed at a time.
_BLOCK = 1 << 17
_NO_ID = -(1 << 62)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of all runs of ``words`` words (of the whole text if it has fewer); A to Z count as a to z.

    A bit is set if it is in over half of the hashes. A text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(parts) - words + 1)]
    ends = ends[min(words, len(parts)) - 1 :]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), _BLOCK):
        spans = zip(starts[k : k + _BLOCK].tolist(), ends[k : k + _BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def masks(bits: int, flips: int = FLIPS) -> np.ndarray:
    """All values of ``bits`` bits with at most ``flips`` of them set, those with fewer first."""
    return np.array([sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)], U64)


def _connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value that is connected to a smaller one by the pairs ``(a, b)``, and the smallest such value."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[moved], nodes[label[moved]]
        label = new


def collide(variants: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(id, smallest id)`` of all ids connected through equal variants."""
    order = np.argsort(variants)
    ordered = variants[order]
    same = ordered[1:] == ordered[:-1]
    later = np.flatnonzero(same) + 1
    return _connected(ids[order[later - 1]], ids[order[later]])


def _meet(batches: Iterator[pa.RecordBatch], bits: int, flips: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints whose variants meet, from rows ``(cell, slice, slices, fingerprint, id)`` sorted by cell and slice."""
    rest = 64 - bits
    tails = [masks(rest, n) for n in range(flips + 1)]
    now, found = None, []

    def links() -> pa.RecordBatch:
        src, dst = collide(*(np.concatenate(x) for x in zip(*found)))
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    for batch in batches:
        cell, slice_, slices, prints, ids = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (slice_[1:] != slice_[:-1])) + 1
        for part in np.split(np.arange(len(cell)), cuts) if len(cell) else []:
            key = cell[part[0]], slice_[part[0]]
            if key != now:
                if found:
                    yield links()
                now, found = key, []
            prefix = U64(key[0]) << U64(rest) if bits else U64(0)
            values = prints[part].view(U64)
            head = values >> U64(rest) if bits else np.zeros(len(part), U64)
            left = flips - np.bitwise_count(head ^ U64(key[0])).astype(int)
            tail = values & U64((1 << rest) - 1)
            for n in range(flips + 1):
                of = np.flatnonzero(left == n)
                for k in range(0, len(of), 1000):
                    some = of[k : k + 1000]
                    variants = (tail[some, None] ^ tails[n] | prefix).ravel()
                    owners = np.repeat(ids[part[some]], len(tails[n]))
                    if slices[part[0]] > 1:
                        mine = mix(variants) % U64(slices[part[0]]) == U64(key[1])
                        variants, owners = variants[mine], owners[mine]
                    found.append((variants, owners))
    if found:
        yield links()


def meeting_links(prints: DataFrame, flips: int = FLIPS) -> DataFrame:
    """Links ``(src, dst)`` that connect all ids whose fingerprints differ in at most ``2 * flips`` bits.

    ``prints`` has distinct rows ``fingerprint, id``. Whatever shares a variant
    is close enough, as both lie within ``flips`` of it, so no pair is checked
    again, and a cell returns one link for each id instead of all pairs. Cells of
    very many variants are cut into slices by a hash of the variants.
    """
    ship_package(prints.sparkSession)
    total = prints.count() * len(masks(64, flips))
    bits = min(24, max(0, (total // CELL_VARIANTS).bit_length()))
    head = F.shiftrightunsigned("fingerprint", 64 - bits) if bits else F.lit(0).cast("long")
    near = F.array(*[F.lit(int(m)).cast("long") for m in masks(bits, flips)])
    sent = prints.select("fingerprint", "id", head.alias("head"), F.explode(near).alias("mask")).withColumn("cell", F.col("head").bitwiseXOR(F.col("mask")))
    variants = F.element_at(F.array(*[F.lit(len(masks(64 - bits, flips - n))) for n in range(flips + 1)]), (F.bit_count("mask") + 1).cast("int"))
    sizes = sent.groupBy("cell").agg(F.ceil(F.sum(variants) / CELL_VARIANTS).cast("long").alias("slices"))
    cells = sent.join(stored(sizes, "simhash-cells"), "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "slices", "fingerprint", "id"
    )
    ordered = cells.repartition("cell", "slice").sortWithinPartitions("cell", "slice")
    return ordered.mapInArrow(lambda batches: _meet(batches, bits, flips), "src bigint, dst bigint")


def link_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, flips: int = FLIPS) -> DataFrame:
    """Per row: ``id``, ``fingerprint`` (a 64-bit whole number) and ``component_id``, the smallest id that links reach.

    Texts that are null or without words have fingerprint 0 and are linked like
    any other. Ids are whole numbers and unique, but for rows repeated exactly;
    a null id may occur once. Equal fingerprints are grouped first and take part once.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columns_of(batches, "text"):
            texts = batch.column(1).cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py() or b"", words) for t in texts], U64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(sign, "id bigint, fingerprint bigint"), "simhashes")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-simhashes")
    links = stored(meeting_links(firsts, flips), "simhash-links")
    groups = stored(connected_components(links), "simhash-components")
    found = prints.join(firsts.select("fingerprint", F.col("id").alias("first_id")), "fingerprint").join(groups, F.col("first_id") == groups["node"], "left")
    known = lambda x: F.when(x != _NO_ID, x)
    return found.select(known(F.col("id")).alias("id"), "fingerprint", known(F.coalesce("component", "first_id")).alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its fingerprint in hexadecimal, and its group of near copies."""
    found = link_fingerprints(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

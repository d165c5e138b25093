"""Link documents whose word shingles overlap, by signatures over partitions of the shingles' domain.

For sets of similar size, a Jaccard similarity bounds how many shingles may
differ. Hashes deal all possible shingles into parts, so many that two linked
sets differ by at most one shingle in some part. Each part has three
subdivisions; leaving out any one of them gives three signatures, and one of
those is equal for both sets. Sets are therefore compared only where they share
a signature, and no link can be missed.

A signature over a region without any shingle says nothing, and unrelated sets
share it. There are more parts than needed, so that a set can leave such
signatures out as long as it has few of them. Sets that meet are compared by
short bit folds first; only those with a likely partner send their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.stored import rows_of, stored
from tillscope.llm.text_arrays import U64, Texts, columns_of, mix, window_hashes
from tillscope.operators.components import connected_components
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

#: Words of a shingle, and the similarity (shared of all shingles, in percent) from which documents are linked.
SHINGLE_WORDS = 5
PERCENT = 80
#: Ratio of the largest to the smallest size in a band; what one task compares at a time, in shingles.
BAND_RATIO = 1.3
CELL_SHINGLES = 2_000_000
#: Parts beyond the needed ones, as a share of these.
SPARE_PARTS = 0.15
#: Digests of sets that a task remembers, to sign copies once.
REMEMBERED = 1_000_000
_SUBDIVISIONS = 3
_NO_ID = -(1 << 62)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Rows ``(least, most, needed, parts)``: a band takes sets of these sizes and has so many parts.

    In ``needed`` parts, two linked sets differ by at most one shingle in one
    part at least, and each further part adds another.

    The smaller set of a linked pair lies in one band's lower section, from
    ``least`` up to ``BAND_RATIO`` times that; the other is at most
    100 / ``percent`` times as large, which ``most`` allows for.
    """
    bands, least = [], 1
    while least <= largest:
        lower = int(least * BAND_RATIO)
        most = lower * 100 // percent
        differing = (100 - percent) * (lower + most) // (100 + percent)
        if differing:
            needed = differing // 2 + 1
            bands.append((least, most, needed, needed + int(needed * SPARE_PARTS)))
        least = lower + 1
    return np.array(bands, np.int64).reshape(-1, 4)


def shingle_sets(texts: Texts, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A to Z count as a to z."""
    starts, ends, firsts = texts.words()
    hashes, at = window_hashes(texts.span_hashes(starts, ends, lower=True), firsts, words)
    return [np.unique(part) for part in np.split(hashes, np.searchsorted(at, firsts[1:-1]))] if len(texts) else []


def signatures(shingles: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """The signatures of a set; those of sets of one size only, which link to equal sets alone, have none.

    Empty regions have no signature, unless they lie in more parts than there are to spare.
    """
    out = [np.zeros(0, U64)]
    for least, most, needed, parts in bands[(bands[:, 0] <= len(shingles)) & (len(shingles) <= bands[:, 1])]:
        sums = np.zeros(parts * _SUBDIVISIONS, U64)
        at = ((shingles >> U64(16)) % U64(len(sums))).astype(np.int64)
        np.add.at(sums, at, mix(shingles))
        filled = np.bincount(at, minlength=len(sums)).reshape(parts, _SUBDIVISIONS) > 0
        empty = filled.sum(1, keepdims=True) == filled
        sums = sums.reshape(parts, _SUBDIVISIONS)
        part = mix(np.arange(parts, dtype=U64) + U64(int(least) << 32))[:, None] + np.arange(_SUBDIVISIONS, dtype=U64)
        found = mix(sums.sum(1, keepdims=True) - sums + mix(part))
        out.append(found[~empty] if empty.any(1).sum() <= parts - needed else found.ravel())
    return np.concatenate(out)


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return int(mix(shingles).sum(dtype=U64).view(np.int64)), int(mix(shingles ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64).view(np.int64))


def fold(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A set as bits (a power of two, 64 at least), each the parity of its shingles there.

    Two folds differ in no more bits than the sets differ in shingles.
    """
    return np.packbits(np.bincount((shingles & U64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").view(U64)


def fold_bits(size: int) -> int:
    """Bits of the fold that is kept of a set of ``size`` shingles."""
    return 1 << int(max(64, size * 5 // 4) - 1).bit_length()


def with_partners(sizes: np.ndarray, folds: list[bytes], percent: int = PERCENT) -> np.ndarray:
    """Which sets may be linked with another one of these, as far as their folds tell."""
    shortest = min(map(len, folds)) // 8
    # Halves added up make the fold of half the length.
    even = np.stack([np.bitwise_xor.reduce(np.frombuffer(f, U64).reshape(-1, shortest), axis=0) for f in folds])
    found = np.zeros(len(folds), bool)
    for k in range(len(folds) - 1):
        differing = np.bitwise_count(even[k + 1 :] ^ even[k]).sum(1, dtype=np.int64)
        near = (100 + percent) * differing <= (100 - percent) * (sizes[k + 1 :] + sizes[k])
        found[k + 1 :] |= near
        found[k] |= near.any()
    return found


def linked_groups(ids: list[int], sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """``(id, smallest id)`` of all sets connected by links to another.

    Most pairs need no closer look than at their folds, nor do pairs that are connected already.
    """
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    bits = 1 << int(max(64, 8 * np.median(sizes)) - 1).bit_length()
    folds = np.stack([fold(sets[k], bits) for k in order])
    group = np.arange(len(order))
    for k in range(len(order) - 1):
        differing = np.bitwise_count(folds[k + 1 :] ^ folds[k]).sum(1, dtype=np.int64)
        near = (100 + percent) * differing <= (100 - percent) * (sizes[k + 1 :] + sizes[k])
        for other in np.flatnonzero(near) + k + 1:
            if group[other] != group[k]:
                shared = len(np.intersect1d(sets[order[k]], sets[order[other]], assume_unique=True))
                if (100 + percent) * shared >= percent * (sizes[k] + sizes[other]):
                    low, high = sorted((group[k], group[other]))
                    group[group == high] = low
    return [(ids[order[k]], ids[order[g]]) for k, g in enumerate(group.tolist()) if g != k]


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: ``id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from it.

    A text's set holds its distinct runs of ``words`` words, or its whole
    sequence of words if it has fewer. Texts that are null or without words have
    an empty set and link to nothing. Ids are whole numbers and unique, but for
    rows repeated exactly; a null id may occur once.

    Equal sets are grouped first and take part once. Sets sharing signatures
    are gathered around the smallest id among them and compared there, by folds
    and then by text; where a gathering is large, in cells of two blocks each, so
    that no task holds more than ``CELL_SHINGLES`` or so.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columns_of(batches, "text"):
            sets = shingle_sets(Texts(batch.column(1)), words)
            digests = np.array([(len(s), *_digest(s)) for s in sets], np.int64).reshape(-1, 3)
            folds = pa.array([fold(s, fold_bits(len(s))).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, digests.T.copy()), folds], ["id", "n_shingles", "d1", "d2", "fold"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = size_bands(percent, 1 << 40), set()
        for batch in columns_of(batches, "text"):
            found = []
            for s in shingle_sets(Texts(batch.column(1)), words):
                new = len(s) > 0 and (digest := _digest(s)) not in seen
                if new and len(seen) < REMEMBERED:
                    seen.add(digest)
                found.append(signatures(s, bands) if new else np.zeros(0, U64))
            ids = np.repeat(batch.column(0).to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [np.zeros(0, U64)]).view(np.int64)), pa.array(ids)], ["signature", "id"])

    def screen(cell: pa.Table) -> pa.Table:
        likely = with_partners(cell.column("n_shingles").to_numpy(), cell.column("fold").to_pylist(), percent)
        return cell.select(["centre", "a", "b", "id"]).filter(pa.array(likely))

    def compare(cell: pa.Table) -> pa.Table:
        sets = [s for part in cell.column("text").chunks for s in shingle_sets(Texts(part), words)]
        links = np.array(linked_groups(cell.column("id").to_pylist(), sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    measured = stored(texts.mapInArrow(measure, "id bigint, n_shingles bigint, d1 bigint, d2 bigint, fold binary"), "shingle-sets")
    sets = measured.drop("fold")
    same_set = ["n_shingles", "d1", "d2"]
    copies = sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = sets.join(stored(copies.drop("n"), "equal-sets"), same_set, "left").select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id"))
    firsts = stored(firsts, "first-of-equal")

    signed = texts.mapInArrow(sign, "signature bigint, id bigint")
    shared = signed.repartition("signature").sortWithinPartitions("signature", "id").mapInArrow(_gather, "centre bigint, id bigint")
    members = stored(shared.distinct(), "gatherings")
    blocks = F.ceil(F.sum("n_shingles") / CELL_SHINGLES)
    large = stored(members.join(sets, "id").groupBy("centre").agg(blocks.alias("blocks")).where("blocks > 1"), "large-gatherings")
    block = F.pmod(F.xxhash64("id"), "blocks")
    others = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = members.join(large, "centre", "left").select("centre", "id", F.coalesce(block, F.lit(0)).alias("own"), F.explode(others).alias("other"))
    cells = cells.select("centre", "id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    folds = measured.select("id", "n_shingles", "fold")
    likely = folds.join(cells, "id").groupBy("centre", "a", "b").applyInArrow(screen, "centre bigint, a bigint, b bigint, id bigint")
    likely = stored(likely, "likely-partners")
    links = rows_of(texts, "id", likely).join(likely, "id").groupBy("centre", "a", "b").applyInArrow(compare, "src bigint, dst bigint")

    of = lambda name: firsts.select(F.col("id").alias(name), F.col("first_id").alias(f"{name}_first"))
    edges = links.distinct().join(of("src"), "src").join(of("dst"), "dst").select("src_first", "dst_first")
    groups = stored(connected_components(edges, "src_first", "dst_first"), "components")
    found = firsts.join(groups, firsts["first_id"] == groups["node"], "left")
    known = lambda x: F.when(x != _NO_ID, x)
    return found.select(known(F.col("id")).alias("id"), "n_shingles", known(F.coalesce("component", "first_id")).alias("component_id"))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and id, ``(centre, id)`` for all that share a signature: centre is the first of them."""
    last, centre = None, 0
    for batch in batches:
        if not len(batch):
            continue
        signature, ids = (c.to_numpy() for c in batch.columns)
        new = np.concatenate(([signature[0] != last], signature[1:] != signature[:-1]))
        run = np.cumsum(new)
        centres = np.concatenate(([centre], ids[new]))[run]
        others = np.flatnonzero(~new & (ids != centres))
        pairs = np.stack((centres[others], ids[others]), 1)
        pairs = np.unique(np.concatenate((pairs, np.repeat(pairs[:, :1], 2, 1))), axis=0)
        last, centre = signature[-1], centres[-1]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["centre", "id"])


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the row of the smallest id of each linked group, all columns unchanged."""
    groups = link_near_duplicates(docs, id_col, text_col, words, percent)
    gone = stored(groups.where(F.col("component_id") != F.coalesce("id", F.lit(_NO_ID))).select(F.col("id").alias("gone")), "near-copies")
    return docs.join(gone, docs[id_col] == gone["gone"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the number of its four-word shingles, and its group by links of 85 percent or more."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85).withColumnRenamed("id", "doc_id")

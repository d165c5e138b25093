"""Pack tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.llm.text_arrays import columns_of
from tillscope.llm.tokens import word_tokens
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Id that ends every example.
END = np.array([1], "<u4").tobytes()


class Limits(NamedTuple):
    """What one sequence may hold: tokens, pieces of examples, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of an example; those before ``prompt`` bear no loss."""

    id: object
    start: int
    ids: bytes
    prompt: int
    total: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    @property
    def loss(self) -> int:
        return self.length - min(self.length, max(0, self.prompt - self.start))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the rest."""
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def _fitting(piece: Piece, tokens: int, loss: int) -> int:
    """How many leading tokens of ``piece`` fit into room for so many tokens and loss-bearing tokens."""
    masked = piece.length - piece.loss
    return min(piece.length, tokens, masked + loss)


def pack(pieces: list[Piece], limits: Limits, last: bool) -> Iterator[list[Piece]]:
    """Sequences made of ``pieces``; unless ``last``, returns (as the generator's value) those of the unfinished one.

    Examples over a limit are first cut to full sequences. Then one sequence is
    filled at a time: of the pieces that fit, the one whose demands point most
    in the direction of the room left (largest dot product, each limit counting
    as 1) comes next. When none fits, the gap is closed with the beginning of
    the largest piece. So sequences are full unless the segments or the
    loss-bearing tokens run out first.
    """
    whole = []
    for piece in pieces:
        while piece.length > (fits := _fitting(piece, limits.tokens, limits.loss_tokens)):
            head, piece = piece.cut(fits)
            yield [head]
        if piece.length == limits.tokens:
            yield [piece]
        else:
            whole.append(piece)
    size = np.array([(p.length, 1, p.loss) for p in whole], float).reshape(-1, 3)
    limit = np.array(limits, float)
    demands = size / limit**2
    left = np.ones(len(whole), bool)
    while left.any():
        room, bin_ = limit.copy(), []
        while room[0] >= 1 and room[1] >= 1:
            fits = left & (size <= room).all(1)
            if fits.any():
                k = int(np.where(fits, demands @ room, -1.0).argmax())
                piece, left[k] = whole[k], False
            elif left.any():
                k = int(np.where(left, size[:, 0], -1.0).argmax())
                fitting = _fitting(whole[k], int(room[0]), int(room[2]))
                if not fitting:
                    break
                piece, whole[k] = whole[k].cut(fitting)
                size[k] = whole[k].length, 1, whole[k].loss
                demands[k] = size[k] / limit**2
            else:
                break
            bin_.append(piece)
            room -= piece.length, 1, piece.loss
        if not left.any() and room[0] >= 1 and not last:
            return bin_
        yield bin_
    return []


def powers_of_two(pieces: list[Piece], limit: int) -> Iterator[list[Piece]]:
    """A short sequence as sequences whose lengths are powers of two, which need no padding."""
    length = sum(p.length for p in pieces)
    if length == limit:
        yield pieces
        return
    pieces = list(pieces)
    while length:
        room = 1 << (length.bit_length() - 1)
        length -= room
        out = []
        while room:
            head, rest = pieces[0].cut(min(room, pieces[0].length))
            out.append(head)
            room -= head.length
            pieces[:1] = [rest] if rest.length else []
        yield out


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Token ids of all examples, cut into pieces and laid out in sequences.

    An example is its prompt (if ``prompt_col`` is given; it bears no loss), its
    text and an end token; null texts count as empty, so every row yields at
    least one piece. Rows of equal id are examples of their own. Columns:
    ``id``, ``start`` (tokens of the example before the piece), ``ids`` (binary,
    four little-endian bytes each), ``total`` (tokens of the example),
    ``sequence_id`` and ``offset`` within the sequence.

    Each task packs its own rows in pools of one bounded chunk of text and
    carries what remains over; nothing is shuffled. Sequences are full, but for
    those that another limit stops and the last one of each task, which are cut
    to powers of two. ``tokenizer`` is a file that every executor can read.
    """
    ship_package(examples.sparkSession)
    id_type = examples.schema[id_col].dataType
    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    rows = examples.select(F.col(id_col).alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("total", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer).encode
        number = TaskContext.get().partitionId() << 40
        open_: list[Piece] = []
        kind = None

        def laid_out(packed: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in (s for pieces in packed for s in powers_of_two(pieces, limits.tokens)):
                offset = 0
                for p in sequence:
                    rows.append((p.id, p.start, p.ids, p.total, number, offset))
                    offset += p.length
                number += 1
            columns = list(zip(*rows)) or [()] * 6
            types = (kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in columns_of(batches, "text"):
            kind = batch.schema.field("id").type
            pool = open_
            for key, prompt, text in zip(*(c.to_pylist() for c in batch.columns)):
                head = encode(prompt)
                ids = head + encode(text) + END
                pool.append(Piece(key, 0, ids, len(head) // 4, len(ids) // 4))
            sequences = []
            packing = pack(pool, limits, last=False)
            while True:
                try:
                    sequences.append(next(packing))
                except StopIteration as end:
                    open_ = end.value
                    break
            yield laid_out(iter(sequences))
        if open_:
            yield laid_out(pack(open_, limits, last=True))

    return rows.mapInArrow(run, schema)


def _places() -> list[str | Column]:
    """Columns of a piece of ``pack_examples``: which tokens of the document it holds, their checksum, and where they lie."""
    return [
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("total").alias("doc_tokens"),
        "sequence_id",
        "offset",
    ]


def packed_pieces(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    return pack_examples(documents, f"{tokenizer_dir}/{TOKENIZER_FILE}").select(F.col("id").alias("doc_id"), *_places())


def packed_sequences(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The pieces of ``packed_pieces`` with their token ids: those of one ``sequence_id``, by ``offset``, make a sequence.

    Documents may come in several copies; ``example`` is a number of each row,
    so the pieces of one copy share it and no other's have it.
    """
    key = F.struct("doc_id", F.monotonically_increasing_id().alias("example"))
    pieces = pack_examples(documents.select(key.alias("id"), "text"), f"{tokenizer_dir}/{TOKENIZER_FILE}", id_col="id")
    return pieces.select("id.doc_id", "id.example", *_places(), "ids")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed; the tokenizers' folder is named by the environment variable TOKENIZER_DIR."""
    import os

    return packed_pieces(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])

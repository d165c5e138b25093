"""A byte-level convolutional network that rates the quality of whole texts.

Bytes are embedded and passed through learned filters over overlapping chunks
that cover the text from end to end. Each filter's strongest response in a
chunk makes the chunk's logit; the mean over all chunks is the text's. The
network is small enough to train in NumPy in seconds on a bounded sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.text_arrays import Texts, chunks, passage
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

WIDTH, CHANNELS, FILTERS = 8, 8, 16
CHUNK, STEP = 384, 320
#: Bound of the training sample: texts of each label, and chunks of each text.
TRAINING_TEXTS = 600
TRAINING_CHUNKS = 4
#: Characters in a row that are read of a text to train on; the chunks come from there.
TRAINING_CHARS = 50 * CHUNK
EPOCHS, BATCH, RATE = 12, 64, 0.01
_BLOCK = 1 << 15


class QualityModel(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _responses(model: QualityModel, data: np.ndarray) -> np.ndarray:
    """Filter responses at every position of ``data`` but the last ``WIDTH - 1``."""
    embedded = model.embedding[data]
    windows = np.lib.stride_tricks.sliding_window_view(embedded.reshape(-1), WIDTH * CHANNELS)[::CHANNELS]
    return np.maximum(windows @ model.filters + model.bias, 0)


def train(texts: list[bytes], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit the network with Adam on random chunks of the texts; both labels weigh the same."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, FILTERS**-0.5, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    if len(set(labels)) < 2:
        return model._replace(weights=model.weights * 0, offset=np.array([6.0 if 1 in labels else -6.0 if labels else 0.0], np.float32))
    rows, lengths, targets = [], [], []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text + b" " * WIDTH, np.uint8)
        for start in rng.integers(0, max(1, len(data) - CHUNK + 1), TRAINING_CHUNKS):
            piece = data[start : start + CHUNK]
            rows.append(np.pad(piece, (0, CHUNK - len(piece)), constant_values=32))
            lengths.append(max(1, min(len(text), CHUNK - WIDTH + 1)))
            targets.append(label)
    rows, lengths, targets = np.stack(rows), np.array(lengths), np.array(targets, np.float32)
    balance = np.where(targets == 1, 0.5 / targets.mean(), 0.5 / (1 - targets.mean())).astype(np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for first in range(0, len(order), BATCH):
            step += 1
            take = order[first : first + BATCH]
            gradients = _gradients(model, rows[take], lengths[take], targets[take], balance[take])
            for p, g, (m, v) in zip(model, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _gradients(model: QualityModel, rows: np.ndarray, lengths: np.ndarray, targets: np.ndarray, balance: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss; only each filter's strongest position in a chunk passes one on."""
    n = len(rows)
    responses = _responses(model, rows.reshape(-1))
    responses = np.concatenate((responses, np.zeros((WIDTH - 1, FILTERS), np.float32))).reshape(n, CHUNK, FILTERS)[:, : CHUNK - WIDTH + 1]
    responses[np.arange(responses.shape[1]) >= lengths[:, None]] = 0
    place, pooled = responses.argmax(1), responses.max(1)
    error = (_probability(pooled @ model.weights + model.offset) - targets) * balance / n
    passed = error[:, None] * model.weights * (pooled > 0)
    at = rows[np.arange(n)[:, None, None], place[:, :, None] + np.arange(WIDTH)]
    inputs = model.embedding[at].reshape(n, FILTERS, WIDTH * CHANNELS)
    to_embedding = np.zeros_like(model.embedding)
    back = (passed[:, :, None] * model.filters.T[None]).reshape(n, FILTERS, WIDTH, CHANNELS)
    np.add.at(to_embedding, at.reshape(-1), back.reshape(-1, CHANNELS))
    return [to_embedding, np.einsum("nf,nfd->df", passed, inputs), passed.sum(0), pooled.T @ error, error.sum(keepdims=True)]


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def score(texts: Texts, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text, from all its bytes."""
    lengths = np.diff(texts.offsets)
    # Every text is followed by spaces, so that no filter sees the next one.
    starts = texts.offsets[:-1] + WIDTH * np.arange(len(texts))
    data = np.full(len(texts.data) + WIDTH * (len(texts) + 1), 32, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(WIDTH * np.arange(len(texts)), lengths)] = texts.data
    pieces = np.maximum(1, -(-(lengths - (CHUNK - STEP)) // STEP))
    of_text = np.repeat(np.arange(len(texts)), pieces)
    begin = starts[of_text] + STEP * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(begin + CHUNK, starts[of_text] + np.maximum(1, lengths[of_text]))
    logits = np.zeros(len(begin), np.float32)
    done = 0
    while done < len(begin):
        upto = max(done + 1, int(np.searchsorted(begin, begin[done] + _BLOCK)))
        first = begin[done]
        found = _responses(model, data[first : end[done:upto].max() + WIDTH])
        edges = np.stack((begin[done:upto], end[done:upto]), 1).reshape(-1) - first
        logits[done:upto] = np.maximum.reduceat(found, edges, axis=0)[::2] @ model.weights + model.offset
        done = upto
    return _probability(np.bincount(of_text, logits, len(texts)) / pieces)


def learn_quality(labelled: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on a bounded sample of ``labelled`` (ids with label 0 or 1) and the texts that ``documents`` has for them.

    About ``TRAINING_TEXTS`` rows of each label are drawn by a hash of their
    id, and of a longer text ``TRAINING_CHARS`` characters from a place that the
    hash picks. Without any, every text scores 0.5.
    """
    usable = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    counts = {row[0]: row[1] for row in usable.groupBy("label").agg(F.count(F.lit(1))).collect()}
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("label") == 1, TRAINING_TEXTS / max(1, counts.get(1, 0))).otherwise(TRAINING_TEXTS / max(1, counts.get(0, 0)))
    sample = F.broadcast(usable.where(draw < rate))
    texts = documents.select(F.col(id_col).alias("id"), passage(F.coalesce(text_col, F.lit("")), F.col(id_col), TRAINING_CHARS).alias("text"))
    rows = sorted(tuple(row) for row in texts.join(sample, "id").select("id", "text", "label").collect())
    return train([text.encode() for _, text, _ in rows], [label for _, _, label in rows])


def quality_of(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null counts as empty, and empty texts get a score too."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(score(Texts(texts.slice(a, b - a)), shared.value) for a, b in chunks(texts))]))

    return rate(text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels, by a hash of the id, is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_quality(read_table(spark, data_dir, "labels").where(~held_out), documents)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_of(spark, F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language identification by prediction by partial matching over bytes.

Each language has a context tree: for every sequence of up to ``ORDER`` bytes
seen in training, how often each byte followed. A text's code length under a
language is the sum over its bytes of -log2 of the byte's probability after the
longest known context; a byte not seen there costs an escape and is looked up
after the next shorter context (escape probability: distinct successors over
distinct successors plus all). Statistics are frozen after training, so every
cost is computed once. The trees hold only what was seen, as sorted codes of a
context with the byte after it, and scoring a byte is a search among them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.text_arrays import Texts, chunks, passage, release_memory
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

#: Longest context in bytes. A context and the byte after it make a code of 32 bits.
ORDER = 3
#: Bound of the training sample: so many texts of each language are expected, and so many characters in a row of each text.
TRAINING_TEXTS = 500
TRAINING_CHARS = 20_000
#: Result for texts that are null or have no letter.
UNDETERMINED = "und"
_SCALE = 256  # costs are stored as 16-bit fractions of a bit
_UNSEEN = 8 * _SCALE  # of a byte that no training text had
_BLOCK = 1 << 18  # bytes scored at a time


class Order(NamedTuple):
    """What training saw after contexts of one length; costs have a column for each language."""

    codes: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


class LanguageModel(NamedTuple):
    """The context trees of all languages, by length of the context."""

    languages: list[str]
    orders: list[Order]


def _codes(texts: Texts) -> np.ndarray:
    """Each byte (lowest) with the ``ORDER`` bytes before it; a text starts as if after spaces."""
    data = texts.data.astype(np.uint32)
    codes = data.copy()
    for back in range(1, ORDER + 1):
        before = np.full_like(data, 32)
        before[back:] = data[:-back]
        for ahead in range(back):
            at = texts.offsets[:-1] + ahead
            before[at[at < texts.offsets[1:]]] = 32
        codes |= before << np.uint32(8 * back)
    return codes


def _after(codes: np.ndarray, order: int) -> np.ndarray:
    """The codes with contexts of ``order`` bytes."""
    return codes & np.uint32((1 << 8 * (order + 1)) - 1)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``known``, and where those are."""
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = known[at] == wanted
    return found, at[found]


def train(samples: dict[str, Sequence[str]]) -> LanguageModel:
    """Build the context trees of the given texts by language."""
    languages = sorted(samples)
    counted = [np.unique(_codes(Texts(pa.array(samples[x], pa.string()))), return_counts=True) for x in languages]
    orders: list[Order] = []
    for order in range(ORDER + 1 if languages else 0):
        codes = np.unique(np.concatenate([_after(seen, order) for seen, _ in counted]))
        contexts, context = np.unique(codes >> np.uint32(8), return_inverse=True)
        times = np.zeros((len(codes), len(languages)))
        for k, (seen, count) in enumerate(counted):
            np.add.at(times[:, k], np.searchsorted(codes, _after(seen, order)), count)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, context, times)
        np.add.at(kinds, context, times > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0) * _SCALE
            seen_costs = -np.log2(times / (total + kinds)[context]) * _SCALE
        # Whatever followed a context also followed its shorter form.
        shorter = orders[-1].costs[np.searchsorted(orders[-1].codes, _after(codes, order - 1))] if orders else _UNSEEN
        costs = np.where(times > 0, seen_costs, escapes[context] + shorter)
        fixed_costs, fixed_escapes = (np.minimum(np.rint(x), 65535).astype(np.uint16) for x in (costs, escapes))
        orders.append(Order(codes, fixed_costs, contexts, fixed_escapes))
    return LanguageModel(languages, orders)


def _costs(codes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Cost of each byte in each language."""
    out = np.zeros((len(codes), len(model.languages)), np.int32)
    left = np.arange(len(codes))
    for order in range(ORDER, -1, -1):
        tree = model.orders[order]
        wanted = _after(codes[left], order)
        found, at = _find(tree.codes, wanted)
        out[left[found]] += tree.costs[at]
        left = left[~found]
        known, at = _find(tree.contexts, wanted[~found] >> np.uint32(8))
        out[left[known]] += tree.escapes[at]
    out[left] += _UNSEEN
    return out


def code_lengths(texts: Texts, model: LanguageModel) -> np.ndarray:
    """Bits that each language needs for each text, over all its bytes."""
    out = np.zeros((len(texts), len(model.languages)))
    codes = _codes(texts) if model.languages else np.zeros(0, np.uint32)
    for first in range(0, len(codes), _BLOCK):
        block = codes[first : first + _BLOCK]
        inside = texts.offsets[(texts.offsets > first) & (texts.offsets < first + len(block))]
        starts = np.unique(np.append(inside, first))
        of_text = np.searchsorted(texts.offsets, starts, "right") - 1
        out[of_text] += np.add.reduceat(_costs(block, model), starts - first, axis=0, dtype=np.int64) / _SCALE
    return out


def predict(array: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share among all languages, had they been equally likely before."""
    names, scores = [], [np.zeros(0)]
    for first, end in chunks(array):
        part = array.slice(first, end - first)
        bits = code_lengths(Texts(part), model)
        if not model.languages:
            names += [UNDETERMINED] * len(part)
            scores.append(np.zeros(len(part)))
            continue
        best = bits.argmin(1)
        share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        letters = np.array([any(map(str.isalpha, x or "")) for x in part.to_pylist()], bool)
        names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)]
        scores.append(np.where(letters, share, 0.0))
    release_memory()
    return names, np.concatenate(scores)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the labelled rows; rows without text or label are left out.

    Rows are drawn by a hash of their id, with a rate that makes
    ``TRAINING_TEXTS`` rows of each language likely (all, if it has fewer); of a
    longer text, ``TRAINING_CHARS`` characters from a place that the hash picks.
    """
    usable = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {row[0]: row[1] for row in usable.groupBy(label_col).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return train({})
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rates = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, TRAINING_TEXTS / n))])
    rows = usable.where(draw < rates[F.col(label_col)]).select(F.col(label_col), passage(F.col(text_col), F.col(id_col), TRAINING_CHARS)).collect()
    samples: dict[str, list[str]] = {}
    for language, text in sorted(tuple(row) for row in rows):
        samples.setdefault(language, []).append(text)
    return train(samples)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double>`` for whole texts: the language of the shortest code.

    ``und`` with score 0 for texts that are null, empty or have no letter, and
    for all texts if the model was trained on nothing. Ties go to the first
    language by name.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = predict(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """``docs`` without the texts that are null or have no letter, and with the language found where ``label_col`` is null.

    Learns from the labels in ``docs``; all other columns stay as they are.
    Without any label there is no language to tell, and every text with a letter stays.
    """
    model = learn_languages(docs, id_col, text_col, label_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    # An array of one row or none, so that each text is scored once for both uses.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.array(language_of(docs.sparkSession, F.col(text_col), model)["lang"]).alias("found"))
    kept = rows.select("row", F.explode(F.array_remove("found", UNDETERMINED)).alias("found"))
    return kept.select(*[F.coalesce(f"row.{c}", "found").alias(c) if c == label_col else f"row.{c}" for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

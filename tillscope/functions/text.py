"""Tender-notice text: normalisation, word shingles and Jaccard similarity.

Normalisation and shingling are a small per-row helper run over Arrow
batches, for two reasons: Spark has no Unicode NFKC normalisation, and the
masking patterns are defined with Unicode-aware ``\\b``, ``\\d`` and ``\\s``
(Python semantics). Shingle sets take many times the memory of their text, so
they are handed back a few notices at a time.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Reference-number prefixes masked as REFNUM (followed by '-' or '/').
REFERENCE_PREFIXES = ("NPAS", "SPC", "PWD", "MC", "TN", "REF")

# Rewrites applied in this order, each over the whole text before the next; each
# match becomes its marker. Markers are erased later with every other character
# outside a-z0-9, but meanwhile they keep the words on either side apart.
CODE_AND_MONEY_MASKS = (
    *[(rf"\b{prefix}[-/][A-Z0-9/-]+\b", " REFNUM ") for prefix in REFERENCE_PREFIXES],
    (r"(rs\.?|inr|rupees?)\s*[\d,]+(?:\.\d+)?\s*(?:/-)?", " MONEY "),
    (r"\b\d+(?:\.\d+)?\s*(?:cr|crore|crores|lakh|lakhs)\b", " MONEY "),
)
DATE_MASKS = (
    (r"\b\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}\b", " DATE "),
    (r"\b\d{4}[-/.]\d{1,2}[-/.]\d{1,2}\b", " DATE "),
    (r"\b\d{1,2}\s+[a-z]{3,9}\s+\d{2,4}\b", " DATE "),
    (r"\b[a-z]{3,9}\s+\d{1,2},?\s+\d{2,4}\b", " DATE "),
)

# Portal boilerplate phrases removed from every notice.
BOILERPLATE = ("national procurement aggregation service", "state procurement cell")

SHINGLE_SIZES = (3, 5)

# Dates are matched in lower case only, so that no marker passes for a month.
_MASKS = [(re.compile(p, re.IGNORECASE), m) for p, m in CODE_AND_MONEY_MASKS] + [(re.compile(p), m) for p, m in DATE_MASKS]
_BOILERPLATE = [re.compile(re.escape(p), re.IGNORECASE) for p in BOILERPLATE]
_NOT_WORD = re.compile(r"[^a-z0-9\s]")
_SPACES = re.compile(r"\s+")


def folded(title: str | None, body: str | None) -> str:
    """Title and body in NFKC and lower case; a null part counts as empty."""
    return unicodedata.normalize("NFKC", f"{title or ''} {body or ''}").lower()


def normalize(title: str | None, body: str | None) -> str:
    """Canonical text: NFKC, lower case, codes/amounts/dates masked, boilerplate removed,
    only a-z, 0-9 and single spaces left. A null part counts as empty."""
    text = folded(title, body)
    for pattern, marker in _MASKS:
        text = pattern.sub(marker, text)
    for pattern in _BOILERPLATE:
        text = pattern.sub(" ", text)
    text = _NOT_WORD.sub(" ", text)
    return _SPACES.sub(" ", text).strip()


def masked_pieces(text: str) -> dict[str, list[str]]:
    """What ``normalize`` takes out of a folded text, by the marker put in its place."""
    pieces: dict[str, list[str]] = {}
    for pattern, marker in _MASKS:
        pieces.setdefault(marker.strip(), []).extend(m[0] for m in pattern.finditer(text))
        text = pattern.sub(marker, text)
    return pieces


def word_shingles(words: list[str], size: int) -> list[str]:
    """Distinct ``size``-word shingles in first-seen order; empty below ``size`` words."""
    if len(words) < size:
        return []
    return list(dict.fromkeys(" ".join(words[i : i + size]) for i in range(len(words) - size + 1)))


FEATURES_TYPE = StructType(
    [
        StructField("n_words", IntegerType()),
        StructField("shingles_3", ArrayType(StringType())),
        StructField("shingles_5", ArrayType(StringType())),
    ]
)
#: Notices whose shingles a task holds at a time, however many rows a batch has.
NOTICES_AT_A_TIME = 256


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last two columns, title and body, by the columns of ``FEATURES_TYPE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, NOTICES_AT_A_TIME):
            *kept, titles, bodies = batch.slice(start, NOTICES_AT_A_TIME).columns
            words = [normalize(t, b).split() for t, b in zip(titles.to_pylist(), bodies.to_pylist())]
            sets = [pa.array([word_shingles(w, size) for w in words], pa.list_(pa.string())) for size in SHINGLE_SIZES]
            columns = [*kept, pa.array([len(w) for w in words], pa.int32()), *sets]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], *FEATURES_TYPE.names])


def with_text_features(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of notices, with the word count and distinct 3- and 5-word shingles of their normalised text."""
    texts = docs.select(*keep, F.col("title").alias("_title"), F.col("body").alias("_body"))
    return texts.mapInArrow(_feature_batches, StructType(docs.select(*keep).schema.fields + FEATURES_TYPE.fields))


@F.arrow_udf(StringType())
def _normalized(titles: pa.Array, bodies: pa.Array) -> pa.Array:
    return pa.array([normalize(t.as_py(), b.as_py()) for t, b in zip(titles, bodies)], pa.string())


def normalize_text(title: Column, body: Column) -> Column:
    """Canonical notice text as a column."""
    return _normalized(title, body)


def jaccard(a: Column, b: Column) -> Column:
    """|A n B| / |A u B| of two arrays of distinct values; 0.0 when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)

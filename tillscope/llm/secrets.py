"""Find credentials in texts, and tell live-looking ones from examples that everybody copies.

Patterns find assignments, access keys and long hexadecimal strings. Any other
long mix of letters and digits is only a candidate: over the whole corpus,
candidates are counted by distinct repositories and owners, and one that few of
both have is reported too, while one that many share is an example value.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.stored import stored
from tillscope.llm.text_arrays import Texts, chunks, sums_between
from tillscope.session import ship_package
from tillscope.sources.tables import read_table

KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_LENGTH = {"assign": 12, "access": 18, "hex": 16}
#: Other candidates: so many characters of this kind, with letters of both cases or letters and digits, and varied.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIN_ENTROPY = 3.5
#: A value found with this many distinct owners, or in this many repositories whoever owns them, is a widely copied example.
WIDE_OWNERS = 3
WIDE_REPOSITORIES = 20
_LONG = np.zeros(256, bool)
_LONG[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8)] = True


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of what the patterns find, in code points and in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH["assign"]]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_LENGTH["access"]]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text) if len(m[0]) >= MIN_LENGTH["hex"]]
    return sorted(found)


def looks_random(value: str) -> bool:
    """Letters with digits, spread as evenly as random characters are."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= MIN_ENTROPY


def all_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``pattern_spans`` and the candidates that do not overlap them."""
    found = pattern_spans(text)
    more = [
        (m.start(), 3, m.end(), m[0])
        for m in CANDIDATE.finditer(text)
        if looks_random(m[0]) and not any(start < m.end() and m.start() < end for start, _, end, _ in found)
    ]
    return sorted(found + more)


def _suspicious(texts: Texts) -> np.ndarray:
    """Texts that can match at all: with a colon, an equals sign or 16 long-token characters in a row."""
    starts, ends, _ = texts._runs(_LONG[texts.data])
    long_ = np.zeros(len(texts.data) + 1, np.int64)
    long_[starts[ends - starts >= 16]] = 1
    return (texts.per_text((texts.data == 58) | (texts.data == 61)) + sums_between(long_, texts.offsets[:-1], texts.offsets[1:])) > 0


def _found(spark: SparkSession, text: Column) -> Column:
    """``array<struct<start, kind, end, value>>``, the value as a hash, so that no secret is stored."""
    ship_package(spark)
    fields = [("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]

    @F.arrow_udf("array<struct<start: bigint, kind: bigint, end: bigint, value: bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for a, b in chunks(texts):
            part = texts.slice(a, b - a)
            for k, suspicious in enumerate(_suspicious(Texts(part)).tolist()):
                spans = all_spans(part[k].as_py()) if suspicious else []
                digest = lambda v: int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)
                out.append([dict(start=s, kind=kind, end=e, value=digest(v)) for s, kind, e, v in spans])
        return pa.array(out, pa.list_(pa.struct(fields)))

    return find(text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")


def find_secrets(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """Per row of ``texts``: ``id``, ``spans`` (start, kind, end, value hash), ``n_owned`` and ``n_copied``,
    ``most_repositories`` and ``most_owners`` (of its copied values; 0 without any).

    ``kind`` is an index into ``KINDS``. ``n_owned`` counts spans whose value
    fewer than ``WIDE_OWNERS`` owners and ``WIDE_REPOSITORIES`` repositories have,
    in the whole table; ``n_copied`` the others. Candidates beyond the patterns are in ``spans`` only if owned.
    Null texts have no spans; a null owner or repository counts as none.
    """
    found = stored(
        texts.select(
            F.col(id_col).alias("id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
            _found(texts.sparkSession, F.col(text_col)).alias("spans"),
        ),
        "secret-spans",
    )
    values = found.select("id", "repository", "owner", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    ownership = values.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    copied = stored(ownership.where((F.col("owners") >= WIDE_OWNERS) | (F.col("repositories") >= WIDE_REPOSITORIES)), "copied-values")
    # Both sides are plain tables, so adaptive execution can split a value that very many texts hold.
    counted = ("repositories", "owners")
    by_text = values.join(copied, "value").groupBy("id").agg(F.collect_set("value").alias("copied"), *[F.max(c).alias(f"most_{c}") for c in counted])
    is_copied = lambda s: F.coalesce(F.array_contains("copied", s["value"]), F.lit(False))
    joined = found.alias("f").join(by_text.alias("c"), F.col("f.id").eqNullSafe(F.col("c.id")), "left").select("f.id", "spans", "copied", *[f"most_{c}" for c in counted])
    return joined.select(
        "id",
        F.filter("spans", lambda s: (s["kind"] < 3) | ~is_copied(s)).alias("spans"),
        F.size(F.filter("spans", lambda s: ~is_copied(s))).cast("long").alias("n_owned"),
        F.size(F.filter("spans", is_copied)).cast("long").alias("n_copied"),
        *[F.coalesce(f"most_{c}", F.lit(0)).alias(f"most_{c}") for c in counted],
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and how many are owned or copied."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        "n_owned",
        "n_copied",
        "most_repositories",
        "most_owners",
    )

"""The queries over whole tables: columns, one row for each document, and digests found again."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillscope.llm import exact_duplicates, fill_middle, language_id, line_rules, mixing, near_duplicates, packing, quality_model, repeated_passages, secrets, simhash

COLUMNS = {
    near_duplicates.document_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    language_id.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    repeated_passages.document_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    secrets.document_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    quality_model.document_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    mixing.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    exact_duplicates.document_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    line_rules.document_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    simhash.document_fingerprints: "doc_id bigint, fingerprint string, component_id bigint",
    fill_middle.document_fills: "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string",
}


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    documents.write.parquet(f"{path}/documents.parquet")
    documents.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality", "0 AS toxic").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_one_row_for_each_document(spark, documents, folder, query):
    found = query(spark, folder)
    types = dict(found.dtypes)
    assert {c: types.get(c) for c in (part.split()[0] for part in COLUMNS[query].split(", "))} == dict(part.split() for part in COLUMNS[query].split(", "))
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(r.doc_id for r in documents.select("doc_id").collect())


def test_digests_of_base_spans(spark, documents, folder):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in secrets.document_secrets(spark, folder).collect():
        spans = [f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end, _ in secrets.pattern_spans(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_checksums_of_pieces(spark, documents, folder, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer))
    tool = Tokenizer.from_file(tokenizer)
    pieces = defaultdict(list)
    for r in packing.document_packing(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for row in documents.collect():
        ids = np.array([*tool.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, checksum, total in sorted(pieces[row.doc_id]):
            assert (start, total, checksum) == (at, len(ids), zlib.crc32(ids[start : start + length].tobytes()))
            at += length
        assert at == len(ids)


def test_digests_of_equal_texts(spark, documents, folder):
    texts = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in documents.collect()}
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in exact_duplicates.document_copies(spark, folder).collect())

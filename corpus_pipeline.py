"""From raw documents to packed training sequences: each stage works on all that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.exact_duplicates import drop_exact_duplicates
from tillscope.llm.language_id import keep_known_languages
from tillscope.llm.mixing import emit_mix
from tillscope.llm.near_duplicates import drop_near_duplicates
from tillscope.llm.packing import packed_sequences
from tillscope.llm.stored import stored
from tillscope.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    return keep_known_languages(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by shared word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until the sources have their target weights."""
    return emit_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, as pieces of documents with their token ids; TOKENIZER_DIR names the tokenizers' folder."""
    return packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to the shared folder before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

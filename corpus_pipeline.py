"""Prepare a training corpus: from raw documents to packed token sequences.

Stages, in order:

1. quality rules: documents with bad counts or an odd perplexity go
2. line dedup: lines that repeat an earlier line go
3. near duplicates: one document of each SimHash group stays, and none without a word left
4. source mix: documents repeat until sources have their target weights
5. packing: documents become token sequences of at most 4,096

Each stage gets ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. ``folder`` holds the input tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import line_dedup, mixing, packing, quality, simhash
from starload.llm.frames import restored, with_row, written
from starload.session import read_input


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and lie in their language's perplexity band."""
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less lines that repeat an earlier one; ``n_chars`` follows the text."""
    return line_dedup.remove_repeated_lines(docs, length="n_chars")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, at most 2 bits apart.

    Documents that only repeated others have no word left and go first.
    """
    worded = restored(with_row(docs, "text").where(F.col("text").rlike(r"\S")), docs.columns)
    return simhash.drop_near_duplicates(worded, shingle=3, max_distance=2)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that source sizes follow their 0.7th power, in random order."""
    return mixing.mix(docs, exponent=0.7, seed=7)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and place in a sequence of at most 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=1, capacity=4096), capacity=4096)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs

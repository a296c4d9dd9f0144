"""The corpus operators applied to whole input tables: each job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    language_id, lexical_search, licenses, line_dedup, mixing, packing, quality, simhash, surrogates, token_files,
    vector_join,
)
from starload.session import read_input, scratch_root, unique_name


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that source sizes follow their 0.7th power, in random order."""
    return mixing.mix(read_input(spark, folder, "documents"), exponent=0.7, seed=7)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, fingerprints at most 2 bits apart."""
    return simhash.near_duplicates(read_input(spark, folder, "documents"), shingle=3, max_distance=2)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label, at a cosine of 0.93 or more."""
    return vector_join.near_vectors(read_input(spark, folder, "embeddings"), threshold=0.93)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and index each document's tokens.

    ``doc_id, start, n_tokens, ids_crc32``: where a document's ids begin among
    all ids in document order, how many they are, and their checksum.
    """
    path = f"{scratch_root(spark).rstrip('/')}/{unique_name('token_files')}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_input(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of at most 4,096.

    One row per piece of a document, with its place in the document and in its
    sequence and a checksum of its ids.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_input(spark, folder, "documents"), tokenizer, end_id=1, capacity=4096)
    return packing.pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), capacity=4096)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and the verdict of the quality rules for every document."""
    return quality.judge(read_input(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them, ``held_out``, is never learned from."""
    docs = read_input(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, with how many notices it has."""
    return licenses.document_licenses(read_input(spark, folder, "documents"))


def replaced_personal_data(spark: SparkSession, folder: str, secret: bytes = b"change this key") -> DataFrame:
    """All documents with personal data replaced by surrogates, under a ``secret`` of your own."""
    return surrogates.replace_personal_data(read_input(spark, folder, "documents"), secret)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents less the lines that repeat an earlier line of any document, exactly or nearly."""
    return line_dedup.remove_repeated_lines(read_input(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, to find leaked test passages."""
    return lexical_search.search(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"), k=10)

"""Record framing: turn delivered files into one row per JSON record.

Two framings exist. Event logs hold one object per line, so a line is a record
and the input splits anywhere. Catalogue files hold whole documents: one or more
objects, each possibly spread over many lines, so a document is cut into its
top-level objects with a string-aware pattern that runs inside the JVM.

Both functions take DataFrames shaped like the delivered files
(``file, line_no, raw`` for log lines and ``file, body`` for documents), which
:mod:`starload.sources.files` produces from folders on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string literal, escapes included. Possessive quantifiers keep the
# matcher linear and its stack flat on long values.
_STRING = r'"(?:[^"\\]++|\\.)*+"'


# One top-level object of any depth. Inside a valid object, a closing brace is never
# followed by an opening one, so the object ends at the first brace outside strings
# that is followed by another object or by the end of the text.
OBJECT_PATTERN = r"\{(?:[^}" + '"' + r"]++|" + _STRING + r"|\}(?!\s*+(?:\{|\z)))*+\}"

# One top-level object, or, where no object starts, the rest of the document as
# a single piece that cannot be a record.
_PIECE_PATTERN = "(?:" + OBJECT_PATTERN + r"|\S[\s\S]*+)"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's task slots when the input has fewer partitions.

    Parsing is CPU-bound, and an unsplittable input (one Parquet row group,
    one large text file) would otherwise parse in a single task. Inputs that
    already have enough partitions are left as they are, with no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def record_text(raw: str) -> Column:
    """A line without the white space around its record."""
    return F.btrim(F.col(raw), F.lit(" \t\n\x0b\f\r"))


def scan_log_records(lines: DataFrame) -> DataFrame:
    """One row per event record: ``file, line_no, raw``.

    A trailing CR and surrounding blanks are removed; a line left empty is not
    a record. Repeated lines stay repeated records.
    """
    return (
        lines.select("file", F.col("line_no").cast("int").alias("line_no"), record_text("raw").alias("raw"))
        .where(F.col("raw") != "")
    )


def song_pieces(body: str) -> Column:
    """The top-level objects of a document in order, and last whatever is no object."""
    return F.regexp_extract_all(F.col(body), F.lit(_PIECE_PATTERN), F.lit(0))


def scan_song_documents(documents: DataFrame) -> DataFrame:
    """One row per top-level object of each document: ``file, raw``.

    ``raw`` runs from an object's opening brace to its matching closing brace,
    byte for byte. Text between objects must be white space; anything else
    becomes one trailing piece that later fails to parse, so no content is
    dropped silently.
    """
    return documents.select("file", F.explode(song_pieces("body")).alias("raw"))


def is_single_object(raw: Column | str = "raw") -> Column:
    """True when the text is exactly one JSON object and nothing else.

    The text is read as the first element of an array whose second element is the
    text's own hash. Anything glued to the object, a closing bracket included,
    moves or hides the hash, so only a single valid object leaves it in second place.
    """
    text = F.col(raw) if isinstance(raw, str) else raw
    mark = F.sha1(text)
    read = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"}
    )
    return F.coalesce(F.startswith(text, F.lit("{")) & (F.size(read) == 2) & (F.get(read, F.lit(1)) == mark), F.lit(False))

"""Read delivered JSON files from any Hadoop path, through nested folders.

Without ``recursiveFileLookup`` Spark reads nothing below the first folder
level of these layouts (``log_data/<yyyy>/<mm>/...`` and
``song_data/<A>/<B>/<C>/...``) and reports no error, so both readers set it.
Neither infers a schema.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.sources.records import scan_log_records, scan_song_documents

_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_DEFAULT = "10000"


@contextmanager
def _batched_listing(spark: SparkSession):
    """List folders in batches sized to the cluster while a reader is created.

    Many small folders (one per catalogue file, in the worst layout) are listed
    by a Spark job; with the default of up to 10,000 listing tasks each task
    lists about one folder and task overhead dominates. Two tasks per slot keep
    every slot busy with a batch of folders. A value the session sets is kept.
    """
    conf = spark.conf
    before = conf.get(_LISTING)
    if before == _LISTING_DEFAULT:
        conf.set(_LISTING, str(max(8, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        conf.set(_LISTING, before)


def log_lines(text: DataFrame) -> DataFrame:
    """Lines that a text reader gives, as ``file, line_no, raw, part_start``.

    ``line_no`` is null: tasks share a large file and don't know what stands before their
    part of it. ``part_start`` is the part's first byte, from which :func:`number_lines`
    finds the numbers when they are needed.
    """
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("raw"), F.col("_metadata.file_block_start").alias("part_start"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Fill ``line_no``, from 1 in each file, for lines as :func:`log_lines` gives them.

    A part's lines are counted once more, and the parts before it add up to its offset.
    That table has one row for each part of a file (128 MB of text by default), so it
    is small enough to send to every task, and the text itself is never shuffled.
    """
    placed = lines.drop("line_no").withColumn("_place", F.monotonically_increasing_id())
    parts = placed.groupBy("file", "part_start").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("file", "part_start", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return placed.join(F.broadcast(offsets), ["file", "part_start"]).select("file", line_no.alias("line_no"), "raw")


def read_log_files(spark: SparkSession, path: str | list[str], numbered: bool = False) -> DataFrame:
    """Lines of every file under ``path``, as :func:`log_lines` gives them; ``numbered`` fills ``line_no``.

    Numbers cost a second read, and failed loads number their rejected records by
    themselves, so most loads do without. A line ends only at a line feed.
    """
    with _batched_listing(spark):
        text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    lines = log_lines(text)
    return number_lines(lines) if numbered else lines


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path``, without opening any: ``file`` as the readers name it, and its plain ``path``."""
    with _batched_listing(spark):
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.col("_metadata.file_path").alias("file"), "path")


def read_document_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Whole text of every file under ``path``: ``file, body``."""
    with _batched_listing(spark):
        whole = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))


def scan_records(spark: SparkSession, path: str, framing: str = "lines") -> DataFrame:
    """Every JSON record under ``path``: ``file, raw``.

    ``lines`` reads one record per line (splittable); ``documents`` reads whole
    files and keeps every top-level object, however many lines it spans.
    """
    if framing == "lines":
        return scan_log_records(read_log_files(spark, path)).select("file", "raw")
    if framing == "documents":
        return scan_song_documents(read_document_files(spark, path))
    raise ValueError("framing is 'lines' or 'documents'")

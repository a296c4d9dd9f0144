"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate, its target share of the mixed corpus over
its actual share. A document's number of copies is a Poisson draw with that
mean, found by inverting the distribution at a uniform value hashed from the
seed and the document id. Every document decides for itself, so no source needs
to be gathered or sampled in one place, and a rerun gives the same copies.

Shares are measured in characters, plus one per document for its end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import narrow, restored, with_row, written

# A Poisson variable is a sum of independent ones with smaller means. Rates are
# drawn in parts of at most this mean, so exp(-mean) keeps full precision.
LARGEST_PART = 16.0
# Steps of the distribution listed per part; at mean 16 the rest has a
# probability below 1e-16, less than one step of the uniform value.
STEPS = 70


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``source, size``: characters per source, counting one more for each document."""
    sized = narrow(docs, source, text).toDF("source", "text")
    return sized.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double") + 1).alias("size")
    )


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """``source, weight``: sizes raised to ``exponent``; below 1, small sources gain share."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """``source, rate``: mean copies per document that give each source its target share.

    ``growth`` is the size of the mixed corpus relative to the input. Weights
    need not add up to one; a source without a weight gets rate zero.
    """
    known = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    known = known.select("source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    totals = known.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return known.join(F.broadcast(totals)).select(  # one row of totals
        "source",
        F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") * growth / F.col("size"))
        .otherwise(0.0).alias("rate"),
    )


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, as an array."""
    first = F.exp(-mean)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        F.struct(first.alias("p"), F.array(first).alias("below")),
        lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"),
            F.concat(s["below"], F.array(F.element_at(s["below"], -1) + s["p"] * mean / k)).alias("below"),
        ),
        lambda s: s["below"],
    )


def _uniform(*parts: Column) -> Column:
    """A value in [0, 1) with 53 random bits, hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Each document repeated by its Poisson count, in a random global order.

    Returns the input's columns. A null source is a source of its own. Rows
    with one id (null included) get one count each, all the same. Sources
    missing from ``rates`` disappear; an empty input gives an empty result.
    """
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_PART), F.lit(1)).cast("int")
    steps = rates.select(F.col("source").alias("_source"), parts.alias("_parts"), (F.col("rate") / parts).alias("_mean"))
    # Written first, so that the planner knows its size: a table of few sources is
    # broadcast and the texts stay where they are; a large one is joined by shuffle.
    steps = written(steps.select("_source", "_parts", _distribution(F.col("_mean")).alias("_below")), "mixing_rates")
    rows = with_row(docs, doc_id, source).toDF("_id", "_from", "_row")
    drawn = rows.join(steps, F.col("_from").eqNullSafe(F.col("_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("_below", lambda p: p <= _uniform(F.lit(seed), F.col("_id"), part))),
    )
    drawn = drawn.select("_id", "_row", copies.alias("_copies")).where("_copies > 0")
    copied = drawn.select("_id", "_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    place = F.xxhash64(F.lit(seed + 1), "_id", "_copy")
    dealt = copied.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    return restored(dealt, docs.columns)


def mix(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7, growth: float = 1.0, seed: int = 0) -> DataFrame:
    """Mix ``docs`` to ``weights`` (``source, weight``), or to sizes tempered by ``exponent``."""
    sizes = source_sizes(docs)
    targets = tempered_weights(sizes, exponent) if weights is None else weights
    return replicate(docs, repetition_rates(sizes, targets, growth), seed)

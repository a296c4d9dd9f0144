"""Column-safe access to input tables, and tables written to shared storage between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import scratch_root, unique_name

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def narrow(df: DataFrame, *names: str) -> DataFrame:
    """Only the columns ``names``, found by exact name.

    Columns are taken by position, so an extra column that differs only in
    case (``TEXT`` beside ``text``) does not make the name ambiguous.
    """
    flat = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return flat.select(*[F.col(f"_c{df.columns.index(name)}").alias(name) for name in names])


def with_row(df: DataFrame, *names: str) -> DataFrame:
    """The columns ``names`` plus ``_row``, a struct of all input columns.

    Work columns added later can then never clash with an input column;
    ``restored`` turns ``_row`` back into the input's columns.
    """
    flat = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return flat.select(
        *[F.col(f"_c{df.columns.index(name)}").alias(name) for name in names],
        F.struct(*flat.columns).alias("_row"),
    )


def restored(df: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The original ``columns`` out of ``_row``, with the given ones replaced."""
    return df.select(*[
        replaced[name].alias(name) if name in replaced else F.col("_row")[f"_c{i}"].alias(name)
        for i, name in enumerate(columns)
    ])


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared scratch folder and read it back.

    Later steps start from the files, so a lost executor repeats no earlier work.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark).rstrip('/')}/{unique_name(label)}"
    # What this write shuffled is of no more use once its files are there, so Spark may free it at once.
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

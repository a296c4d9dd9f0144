"""Declared constraints turned into guards and audits.

Parquet tables store ``NOT NULL`` and widths without enforcing them, so the
write projection carries guards that fail the job, and the audits report what
a guard would reject. Guards belong in the projection that is written: a plain
``count()`` prunes unused columns and would skip them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.schemas import FOREIGN_KEYS, TableSpec


def enforce_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the job when a required column of ``spec`` would receive a null."""
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in spec.required:
            col = F.when(
                col.isNull(), F.raise_error(F.lit(f"null in required column {spec.name}.{c}"))
            ).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)


def enforce_widths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the job when a string is longer in UTF-8 bytes than its column allows."""
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in spec.string_columns:
            limit = spec.width(c)
            col = F.when(
                F.octet_length(col) > F.lit(limit),
                F.raise_error(F.lit(f"value longer than {limit} bytes in {spec.name}.{c}")),
            ).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)


def not_null_violations(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per required column: ``table_name, column_name, violations`` (nulls among candidate rows)."""
    parts = []
    for spec in specs:
        required = [c for c in spec.names if c in spec.required]
        if not required:
            continue
        counts = tables[spec.name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
        )
        parts.append(_unpivot(counts, spec.name, required, "violations"))
    return reduce(DataFrame.unionByName, parts)


def width_violations(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per string column: ``table_name, column_name, max_bytes, violations``."""
    parts = []
    for spec in specs:
        strings = spec.string_columns
        if not strings:
            continue
        counts = tables[spec.name].agg(
            *[F.count_if(F.octet_length(c) > F.lit(spec.width(c))).alias(c) for c in strings]
        )
        widths = F.create_map(*[x for c in strings for x in (F.lit(c), F.lit(spec.width(c)))])
        parts.append(
            _unpivot(counts, spec.name, strings, "violations").select(
                "table_name", "column_name",
                widths[F.col("column_name")].cast("int").alias("max_bytes"), "violations",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _unpivot(one_row: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    return one_row.unpivot([], columns, "column_name", value).select(
        F.lit(table).alias("table_name"), "column_name", F.col(value).cast("bigint").alias(value)
    )


def audit_primary_keys(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Every primary-key value found on more than one row: ``table_name, key_value, n``."""
    parts = []
    for spec in specs:
        key = F.col(spec.primary_key)
        parts.append(
            tables[spec.name]
            .groupBy(key.alias("k"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(spec.name).alias("table_name"), _as_text(F.col("k"), spec).alias("key_value"), "n")
        )
    return reduce(DataFrame.unionByName, parts)


def _as_text(key, spec: TableSpec):
    if spec.kind(spec.primary_key) == "timestamp_ntz":
        return F.date_format(key, "yyyy-MM-dd HH:mm:ss")
    return key.cast("string")


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans per declared foreign key: ``constraint_name, orphans``.

    A null reference is not an orphan. Each child table is read once for all of its
    constraints and counted by reference before anything is joined, so a reference
    that many rows share is one row in the join.
    """
    pair = lambda name, column: F.struct(F.lit(name).alias("constraint_name"), F.col(column).cast("string").alias("ref"))
    children: dict[str, list] = {}
    for name, child, child_column, _, _ in FOREIGN_KEYS:
        children.setdefault(child, []).append(pair(name, child_column))
    used = reduce(DataFrame.unionByName, [
        tables[child].select(F.explode(F.array(*pairs)).alias("r")).where("r.ref IS NOT NULL")
        .groupBy("r.constraint_name", "r.ref").agg(F.count(F.lit(1)).alias("n"))
        for child, pairs in children.items()
    ])
    keys = reduce(DataFrame.unionByName, [
        tables[parent].select(pair(name, column).alias("k")).select("k.*") for name, _, _, parent, column in FOREIGN_KEYS
    ]).distinct()
    missing = used.join(keys, ["constraint_name", "ref"], "left_anti").groupBy("constraint_name").agg(F.sum("n").alias("orphans"))
    names = used.sparkSession.range(1).select(F.explode(F.array(*[F.lit(k[0]) for k in FOREIGN_KEYS])).alias("constraint_name"))
    return names.join(missing, "constraint_name", "left").select("constraint_name", F.coalesce("orphans", F.lit(0)).alias("orphans"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n`` for each table, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)

"""Convert extracted text to staging types and find records that cannot load.

Rules: a missing key or JSON null is null; an empty string in a numeric column
is null, and only an empty one; a quoted number converts; a whole number may be
written with a fraction of zeros (``39.0``) or an exponent; decimals keep their whole part, truncated
toward zero; a non-empty value that is not a number of the column's type, or
overflows it, is a conversion failure; a string longer in UTF-8 bytes than its
column's width is a width failure. ANSI casts would throw on the first bad
value, so every conversion is a ``try_cast`` and failures are collected as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.timeparts import event_time
from starload.schemas import TableSpec
from starload.sources.records import is_single_object

_DECIMAL_LIMIT = 10**18

DECIMAL_MODES = ("truncate", "round")


def _whole_number(text: Column, kind: str) -> Column:
    """``text`` as an integer of ``kind``; null if it has a fraction, overflows or isn't a number."""
    exact = text.try_cast("decimal(38,18)")
    return F.coalesce(text.try_cast(kind), F.when(exact == F.floor(exact), exact.try_cast(kind)))


def convert_text(text: Column, kind: str, decimals: str = "truncate") -> Column:
    """Typed value of ``text`` for a column of ``kind``; null when empty or not convertible.

    ``decimals`` says how a fraction meets a whole-number decimal column:
    ``truncate`` keeps the whole part (toward zero), ``round`` rounds half away
    from zero.
    """
    if decimals not in DECIMAL_MODES:
        raise ValueError(f"decimals must be one of {DECIMAL_MODES}")
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        value = _whole_number(text, kind)
    elif kind == "decimal":
        exact = text.try_cast("decimal(38,18)")
        whole = exact.try_cast("bigint") if decimals == "truncate" else F.round(exact, 0).try_cast("bigint")
        value = F.when(F.abs(whole) < F.lit(_DECIMAL_LIMIT), whole.cast("decimal(18,0)"))
    elif kind == "epoch_millis":
        value = event_time(_whole_number(text, "bigint"))
    else:
        raise ValueError(f"no conversion to {kind}")
    return F.when(F.trim(text) != "", value)


def coerce_types(text: DataFrame, spec: TableSpec, decimals: str = "truncate") -> DataFrame:
    """The table's columns converted from text to their declared types.

    Values that do not convert become null; :func:`check_records` reports them.
    """
    return text.select(*[convert_text(F.col(c), k, decimals).alias(c) for c, k in spec.columns])


def _issue(column: str, reason: str, failed: Column) -> Column:
    return F.when(failed, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason")))


def check_records(
    text: DataFrame,
    spec: TableSpec,
    keep: list[str],
    epoch_millis: tuple[str, ...] = (),
) -> DataFrame:
    """Typed staging columns, plus ``issues``: every (column, reason) that blocks the load.

    ``text`` holds ``raw`` and one text column per staging column. Columns named
    in ``epoch_millis`` are read as epoch milliseconds into ``timestamp_ntz``.
    The parse check, the text and the typed value are each computed once, in
    successive projections, and the issue list only refers to those columns.
    """
    kept = [c for c in keep if c != "raw"]
    ok = F.col("_ok") if "_ok" in text.columns else is_single_object("raw")
    staged = text.select(
        *kept, "raw", ok.alias("_ok"),
        *[F.col(c).alias(f"_t_{c}") for c in spec.names],
    )
    typed = staged.select(
        *kept, "raw", "_ok", *[f"_t_{c}" for c in spec.names],
        *[
            convert_text(F.col(f"_t_{c}"), "epoch_millis" if c in epoch_millis else k).alias(c)
            for c, k in spec.columns
        ],
    )
    ok = F.col("_ok")
    issues = []
    for column, kind in spec.columns:
        source, value = F.col(f"_t_{column}"), F.col(column)
        if kind == "string":
            failed = F.octet_length(source) > F.lit(spec.width(column))
            issues.append(_issue(column, "width", ok & failed))
        else:
            failed = source.isNotNull() & (source != "") & value.isNull()
            issues.append(_issue(column, "convert", ok & failed))
    every = F.filter(F.array(_issue_null_column("parse", ~ok), *issues), lambda x: x.isNotNull())
    return typed.select(*keep, *spec.names, every.alias("issues"))


def _issue_null_column(reason: str, failed: Column) -> Column:
    return F.when(
        failed,
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(reason).alias("reason")),
    )


def fail_on_issues(checked: DataFrame, spec: TableSpec, where: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The staging columns and ``keep``, with a guard that fails the job on the first blocked record.

    The guard sits in the projection that is written, so no optimisation can
    prune it away before the data reaches storage.
    """
    first = spec.names[0]
    origin = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in where])
    message = F.concat(
        F.lit(f"record rejected by {spec.name}: "),
        origin,
        F.lit(" "),
        F.to_json(F.col("issues")),
    )
    guarded = F.when(F.size("issues") > 0, F.raise_error(message)).otherwise(F.col(first))
    return checked.select(guarded.alias(first), *spec.names[1:], *keep)


def rejected_rows(
    text: DataFrame,
    spec: TableSpec,
    keep: list[str],
    load_time: Column,
    epoch_millis: tuple[str, ...] = (),
) -> DataFrame:
    """One row per blocked (record, column) in the rejects layout."""
    return issue_rows(check_records(text, spec, keep, epoch_millis), spec, load_time)


def issue_rows(checked: DataFrame, spec: TableSpec, load_time: Column) -> DataFrame:
    """The issues of :func:`check_records` in the rejects layout, one row each.

    The outer explode keeps records without an issue for a moment: for an inner one, the
    optimizer would first filter on the whole issue list and repeat the parse for every part of it.
    """
    line_no = F.col("line_no") if "line_no" in checked.columns else F.lit(None)
    found = checked.select("file", line_no.cast("int").alias("line_no"), "raw", F.explode_outer("issues").alias("issue"))
    return found.where(F.col("issue").isNotNull()).select(
        load_time.alias("load_time"), F.lit(spec.name).alias("table_name"), "file", "line_no",
        F.col("issue.column_name").alias("column_name"), "raw", F.col("issue.reason").alias("reason"),
    )

"""Dense integer ids for new fact rows, without funnelling rows through one task.

A global ``row_number()`` sorts every row in a single task, and
``monotonically_increasing_id()`` is unique but sparse (the partition index sits
in the upper bits). Ids here are the partition's offset plus the row's position
in its partition:

1. rows are sorted within their partitions, so each partition has one fixed
   order, and checkpointed to the shared checkpoint folder, so a lost executor
   recomputes the same partitions in the same order;
2. one small aggregate counts rows per partition (one row per partition, so the
   offsets table is bounded by the partition count, not the data, and is safe
   to broadcast);
3. each row's id is ``start + offset(partition) + position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import scratch_root

_POSITION_BITS = 33
_INT_MAX = 2**31 - 1


def assign_identity(df: DataFrame, name: str, start: int = 0, step: int = 1) -> DataFrame:
    """Add column ``name`` holding ``start, start + step, ...``, each used once.

    Which row gets which id follows the rows' sorted order within partitions;
    the ids are dense, fit in ``int`` (the job fails otherwise) and continue
    from ``start``.
    """
    scratch_root(df.sparkSession)
    fixed = df.sortWithinPartitions(*df.columns).checkpoint(eager=True)
    ranked = fixed.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ordinal = F.col("_offset") + position
    value = F.lit(start) + ordinal * F.lit(step)
    checked = F.when(
        value > F.lit(_INT_MAX), F.raise_error(F.lit(f"{name} exceeds the int range"))
    ).otherwise(value).cast("int")
    return (
        ranked.join(F.broadcast(offsets), part == F.col("_part"))
        .select(checked.alias(name), *df.columns)
    )


def next_id(table: DataFrame, name: str) -> int:
    """The current maximum of ``name`` plus one, or 0 for an empty table."""
    current = table.agg(F.max(name)).first()[0]
    return 0 if current is None else int(current) + 1

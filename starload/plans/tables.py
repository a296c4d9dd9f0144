"""Tables and sinks: a database of the seven typed tables and the ways rows reach them.

A :class:`Warehouse` is one Spark database whose files live under a shared
folder. Appends go through :func:`append_rows`, which checks required columns
and byte widths inside the written projection: a violation fails the write
job, the file committer publishes nothing, and the table keeps its earlier
rows. Each append is its own job, so a failure leaves earlier tables loaded.

Layouts:

* staging tables (those without a sort key) keep each load in a partition of its own,
  so a load that is repeated after a failure replaces its rows instead of doubling them;
* ``songplays`` and ``times`` are bucketed and sorted on ``start_time`` with the
  same bucket count, so joining them on ``start_time`` moves no rows;
* the three small dimensions are written range-partitioned and sorted on
  their key, and their size is recorded so the planner can broadcast them to
  every task while they stay under its threshold.

A warehouse made with ``daily=True`` keeps ``songplays`` and ``times`` in one partition per day
instead of buckets, in files of a size that follows the data. Rows can then be corrected by
rewriting only their days (:func:`replace_rows`), and many small appends be
joined (:func:`starload.plans.compaction.compact_days`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.constraints import enforce_not_null, enforce_widths
from starload.schemas import ALL_TABLES, SPECS, STAGING_TABLES, STAR_TABLES, TableSpec
from starload.session import scratch_root, unique_name

REJECTS_COLUMNS = (
    "load_time TIMESTAMP_NTZ, table_name STRING, file STRING, line_no INT, "
    "column_name STRING, raw STRING, reason STRING"
)


LOAD_ID = "load_id"
PLAY_DATE = "play_date"

# Buckets of a table that is created before its rows are known; larger stars keep their rows by day.
BUCKETS = 16
ROWS_PER_BUCKET = 5_000_000
# Rows that one task sorts and writes to a bucket; a larger bucket gets several files.
ROWS_PER_FILE = 1_000_000
# Rows that a correction may send to every task; more would crowd the driver's memory.
MOST_SENT = 100_000


class Warehouse:
    """A database holding the staging, star and rejects tables."""

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
        buckets: int = BUCKETS,
        daily: bool = False,
    ):
        self.spark = spark
        self.database = database or unique_name("starload")
        root = location or scratch_root(spark)
        self.location = f"{root.rstrip('/')}/{self.database}.db"
        self.buckets = buckets
        self.daily = daily
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def refresh(self, table: str) -> None:
        """Drop cached file listings of ``table``.

        A write made from another session of the same application, such as a
        streaming micro-batch, leaves this session's listing stale.
        """
        self.spark.catalog.refreshTable(self.name(table))

    def table(self, table: str) -> DataFrame:
        """The declared columns of ``table``, without those that only name its partitions."""
        return self.spark.table(self.name(table)).drop(LOAD_ID, PLAY_DATE)

    def tables(self, names=None) -> dict[str, DataFrame]:
        names = names or [t.name for t in ALL_TABLES]
        return {n: self.table(n) for n in names}

    def by_day(self, spec: TableSpec) -> bool:
        return self.daily and spec.bucketed

    def between(self, table: str, low: Column, high: Column) -> DataFrame:
        """The rows of a table by day or by bucket whose sort key lies in a range; other days aren't read."""
        spec = SPECS[table]
        rows = self.spark.table(self.name(table)).where(F.col(spec.sort_key).between(low, high))
        if self.by_day(spec):
            rows = rows.where(F.col(PLAY_DATE).between(F.to_date(low), F.to_date(high)))
        return rows.drop(PLAY_DATE)

    def create_table(self, spec: TableSpec) -> None:
        if self.by_day(spec):
            return create_listed_table(self.spark, self.name(spec.name), spec.ddl_columns(), f"{PLAY_DATE} DATE")
        extra = layout = ""
        if spec.bucketed:
            layout = (
                f" CLUSTERED BY ({spec.sort_key}) SORTED BY ({spec.sort_key})"
                f" INTO {self.buckets} BUCKETS"
            )
        elif not spec.sort_key:
            extra, layout = f", {LOAD_ID} STRING", f" PARTITIONED BY ({LOAD_ID})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({spec.ddl_columns()}{extra}) USING parquet{layout}"
        )

    def create_tables(self) -> None:
        """Create the seven tables if absent: staging, then dimensions, then the fact."""
        for spec in (*STAGING_TABLES, *STAR_TABLES):
            self.create_table(spec)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name('load_errors')} ({REJECTS_COLUMNS}) USING parquet")

    def drop_tables(self) -> None:
        """Drop the seven tables if present."""
        for spec in (*STAGING_TABLES, *reversed(STAR_TABLES)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def reset(self) -> None:
        """Drop and recreate the seven tables, leaving them empty."""
        self.drop_tables()
        self.create_tables()


def create_listed_table(spark: SparkSession, name: str, columns: str, partition: str) -> None:
    """Create a Parquet table whose partitions are simply the folders below it.

    The catalog doesn't list them one by one, so a change of the table's location switches all
    of them in one step (:func:`switch_files`).
    """
    key = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {partition}) USING parquet PARTITIONED BY ({partition.split()[0]})"
        )
    finally:
        spark.conf.set(key, before)


def switch_files(rows: DataFrame, warehouse: Warehouse, table: str, partition: str) -> None:
    """Write ``rows`` to a new folder and make it the table's: readers see all old rows or all new ones.

    For tables of :func:`create_listed_table`. Nothing may write to the table meanwhile. The old
    folder stays, for queries that still read it.
    """
    path = f"{warehouse.location}/{unique_name(table)}"
    rows.write.partitionBy(partition).parquet(path)
    warehouse.spark.sql(f"ALTER TABLE {warehouse.name(table)} SET LOCATION '{path}'")
    warehouse.refresh(table)


def _checked(df: DataFrame, warehouse: Warehouse, spec: TableSpec, size: int = 0) -> DataFrame:
    """``df`` by column position as rows of ``spec``, with the table's checks, dealt out as its layout asks."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name} has {len(spec.columns)} columns, the rows have {len(df.columns)}")
    typed = df.select(
        *[F.col(f"`{src}`").cast(spec.spark_type(dst)).alias(dst) for src, dst in zip(df.columns, spec.names)]
    )
    checked = enforce_widths(enforce_not_null(typed, spec), spec)
    if warehouse.by_day(spec):
        # Adaptive execution joins small days and splits large ones into files of the advisory size.
        dated = checked.withColumn(PLAY_DATE, F.to_date(spec.sort_key)).hint("rebalance", F.col(PLAY_DATE))
        return dated.sortWithinPartitions(PLAY_DATE, spec.sort_key)
    if spec.bucketed:
        # A multiple of the buckets keeps each task within one bucket.
        files = max(1, -(-size // (warehouse.buckets * ROWS_PER_FILE)))
        return checked.repartition(warehouse.buckets * files, spec.sort_key)
    if spec.sort_key:
        return checked.repartitionByRange(spec.sort_key).sortWithinPartitions(spec.sort_key)
    return checked


def append_rows(df: DataFrame, warehouse: Warehouse, table: str, size: int = 0) -> None:
    """Append ``df`` to ``table`` by column position, after the table's checks.

    With its number of rows as ``size``, large buckets are written by several tasks each.
    """
    spec = SPECS[table]
    _checked(df, warehouse, spec, size).write.insertInto(warehouse.name(table), overwrite=False)
    if spec.sort_key and not spec.bucketed:
        warehouse.spark.sql(f"ANALYZE TABLE {warehouse.name(table)} COMPUTE STATISTICS NOSCAN")
    warehouse.refresh(table)


def join_side(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows`` for the right side of a join: few are sent to every task, many are sorted.

    Their number decides, as their size is estimated from compressed files and can be many times larger.
    """
    return rows.hint("merge") if rows.count() > MOST_SENT else rows


def replace_rows(
    warehouse: Warehouse, table: str, gone: DataFrame, added: DataFrame | None = None, key: str | None = None
) -> None:
    """Take the rows ``gone`` (by primary key) out of a table that is kept by day, and put ``added`` in.

    With ``key``, all rows of the same days that share its values with ``gone`` go. If those values are few,
    the rows that stay need not be shuffled to find them.

    Only the days that lose a row are rewritten; other new rows are appended. Both inputs
    must not be recomputed from the table itself once it changes: checkpoint them first.
    """
    spec, name = SPECS[table], warehouse.name(table)
    day = F.to_date(spec.sort_key)
    days = [r[0] for r in gone.select(day).distinct().collect()]
    if days and not warehouse.by_day(spec):
        raise ValueError("rows can only be taken back from a warehouse with daily=True")
    if added is not None:
        append_rows(added.where(~day.isin(days)) if days else added, warehouse, table)
    if not days:
        return
    kept = warehouse.spark.table(name).where(F.col(PLAY_DATE).isin(days)).drop(PLAY_DATE)
    keys = gone.select(key).distinct().checkpoint() if key else gone.select(spec.primary_key)
    rows = kept.join(join_side(keys), keys.columns, "left_anti").select(*spec.names)
    if added is not None:
        rows = rows.unionByName(added.where(day.isin(days)))
    left = {r[0] for r in rows.select(day).distinct().collect()}
    overwrite_partitions(_checked(rows, warehouse, spec), name)
    for empty in set(days) - left:
        nothing = f"SELECT {', '.join('NULL' for _ in spec.names)} FROM range(0)"
        warehouse.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({PLAY_DATE} = DATE '{empty}') {nothing}")
    warehouse.refresh(table)


def write_load(df: DataFrame, warehouse: Warehouse, table: str, load_id: str) -> None:
    """Put the rows of one load into staging table ``table``; the same ``load_id`` again replaces them.

    Rows with a ``load_id`` of their own keep it.
    """
    rows = df if LOAD_ID in df.columns else df.withColumn(LOAD_ID, F.lit(load_id))
    overwrite_partitions(rows, warehouse.name(table))
    warehouse.refresh(table)


def rewrite_table(rows: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Replace a small dimension by ``rows``, which may come from the table itself; old files are deleted."""
    spec = SPECS[table]
    new, old = (replace(spec, name=unique_name(table)) for _ in range(2))
    warehouse.create_table(new)
    _checked(rows, warehouse, spec).write.insertInto(warehouse.name(new.name))
    for before, after in ((table, old.name), (new.name, table)):
        warehouse.spark.sql(f"ALTER TABLE {warehouse.name(before)} RENAME TO {warehouse.name(after)}")
    warehouse.spark.sql(f"DROP TABLE {warehouse.name(old.name)}")
    warehouse.spark.sql(f"ANALYZE TABLE {warehouse.name(table)} COMPUTE STATISTICS NOSCAN")


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions of table ``name`` that ``df`` has rows for.

    ``insertInto`` takes the overwrite mode from the session, not from a write
    option, so the session setting is switched for this write and restored.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key)
    conf.set(key, "dynamic")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        conf.set(key, before)
    df.sparkSession.catalog.refreshTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a stored table, unchanged."""
    return spark.table(name)


def copy_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create ``target`` as a copy of ``source``: same columns, types and rows."""
    spark.sql(f"CREATE TABLE {target} USING parquet AS SELECT * FROM {source}")
    return spark.table(target)


def clear_table(spark: SparkSession, name: str) -> DataFrame:
    """Delete all rows of ``name``, keeping the table and its columns."""
    spark.sql(f"TRUNCATE TABLE {name}")
    return spark.table(name)


def write_replicated(df: DataFrame, warehouse: Warehouse, table: str, sort_key: str) -> DataFrame:
    """Store a small dimension range-partitioned and sorted on ``sort_key``.

    The recorded table size lets the planner broadcast it whole to every task
    of a join, so the fact never moves; past the broadcast threshold the same
    table still joins by shuffle. The returned read is ordered by the key.
    """
    name = warehouse.name(table)
    (df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
       .write.format("parquet").saveAsTable(name))
    warehouse.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    return warehouse.spark.table(name).orderBy(sort_key)


def write_colocated(
    warehouse: Warehouse, tables: dict[str, DataFrame], key: str, buckets: int | None = None
) -> dict[str, str]:
    """Store each DataFrame bucketed and sorted on ``key`` with one bucket count.

    Two such tables join on ``key`` without a shuffle on either side. Without ``buckets``, the
    count follows the largest table: a bucket for every ``ROWS_PER_BUCKET`` rows, and not under ``BUCKETS``.
    """
    n = buckets or max(BUCKETS, *[-(-df.count() // ROWS_PER_BUCKET) for df in tables.values()])
    names = {}
    for table, df in tables.items():
        name = warehouse.name(table)
        (df.repartition(n, key).write.format("parquet").bucketBy(n, key).sortBy(key).saveAsTable(name))
        names[table] = name
    return names


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> Warehouse:
    """Create the seven tables of ``database`` if absent, referenced tables first."""
    warehouse = Warehouse(spark, database=database, location=location)
    warehouse.create_tables()
    return warehouse


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the seven tables of ``database`` if present."""
    Warehouse(spark, database=database).drop_tables()


def reset_schema(spark: SparkSession, database: str, location: str | None = None) -> Warehouse:
    """Drop and recreate the seven tables of ``database``, leaving them empty."""
    warehouse = Warehouse(spark, database=database, location=location)
    warehouse.reset()
    return warehouse

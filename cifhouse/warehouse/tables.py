"""Tables stored as plain partitioned Parquet directories, which `spark.read.parquet` can also read directly.

Parquet files are immutable, so the bronze tables and the registry are hash-bucketed by entry and updated by
copy-on-write: each affected bucket is rewritten with the changed entries' rows replaced. Spark cannot overwrite a path
it is reading, so the data is **staged** first and then **published** with a partition overwrite. Buckets also contain
unchanged entries, so the staged copy is retained until publishing succeeds, and the next job completes an interrupted
publish. Only one writer at a time is supported, and readers may see a partially published write.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cifhouse.functions.quoting import literal
from cifhouse.operators.joins import skew_join, union_all
from cifhouse.runtime.concurrency import run_concurrently
from cifhouse.runtime.folder import Folder
from cifhouse.runtime.scratch import Scratch, write_with_metrics
from cifhouse.warehouse import layout
from cifhouse.warehouse.definitions import WarehouseMetadata, TableDefinition
from cifhouse.warehouse.schemas import build_import_fields, build_aligned_columns

DEFAULT_BUCKETS = 256

_DEFINITIONS_FILE = "_tables.json"

DataFramesByTable = Mapping[str, DataFrame]


class StreamBatch(NamedTuple):
    """A micro-batch identifier that makes appends idempotent across restarts."""

    stream_id: str
    batch_id: int


class _PartitionOverwrite(NamedTuple):
    """Replacement `rows` for the given `partitions` of a table, or for the whole table if `partitions` is None."""

    table: TableDefinition
    rows: DataFrame
    partitions: list | None = None


class Warehouse:
    """A set of tables under one location. A multi-table write stages all of its tables before modifying any.

    `buckets` is the bucket count for new tables and defaults to that of the existing ones. A refresh rewrites
    the bucket of every entry it reloads, so choose a count that keeps each bucket to a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self._root = Folder(spark, location)
        self._buckets = buckets
        self._lock = threading.RLock()

    @property
    def location(self) -> str:
        return self._root.location

    @property
    def last_seq_id(self) -> int:
        """The `seq_id` high-water mark. Rows inserted later always get a higher id."""
        return self._definitions().last_seq_id

    def tables(self) -> dict[str, TableDefinition]:
        return self._definitions().tables

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table's current files. The next write to the table invalidates the returned DataFrame."""
        return self._scan(name, self._definitions()[name])

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        metadata = self._definitions()
        return {name: self._scan(name, metadata[name]) for name in names}

    def read_entry(self, name: str, experiment_id: str) -> DataFrame:
        """Read one entry's rows, using partition pruning and predicate pushdown to skip other buckets and pages."""
        table = self._definitions()[name]
        id_literal = literal(experiment_id)
        buckets = (
            [layout.build_bucket_expr(id_literal, table.buckets)]
            if table.buckets
            else None
        )
        return self._scan(name, table, buckets).filter(f"experiment_id = {id_literal}")

    def read_entries(self, name: str, entries: DataFrame) -> DataFrame:
        """Read the rows of the given entries, scanning only their buckets."""
        table = self._definitions()[name]
        entry_ids = entries.select("experiment_id")
        df = self._scan(
            name,
            table,
            layout.collect_entry_buckets(entry_ids, {table.buckets} - {None}).get(
                table.buckets
            ),
        )
        return skew_join(df, entry_ids.distinct(), ["experiment_id"], "left_semi").to(
            df.schema
        )

    def register_views(self) -> None:
        """Register each table's current contents as a temporary view with the same name."""
        for name, df in self.read_all(self.tables()).items():
            df.createOrReplaceTempView(name)

    def define(
        self, schemas: Mapping[str, list[StructField]], dry_run: bool = False
    ) -> dict[str, list[StructField]]:
        """Create missing tables and append missing columns, which are null for existing rows.

        A schema that starts with `BRONZE_KEY_FIELDS` defines a bronze table. Returns the columns added to each table.
        Every job calls this first, so it also recovers any interrupted write.
        """
        self._publish(self._definitions().unpublished)
        with self._changing(save=not dry_run) as metadata:
            for name in schemas.keys() - metadata.tables.keys() - set(metadata.dropped):
                if self._root.holds(name):
                    raise FileExistsError(
                        f"{self.path(name)} exists, but is no table of this warehouse"
                    )
            max_buckets = max(
                (table.buckets or 0 for table in metadata.tables.values()), default=0
            )
            return metadata.define(
                schemas, self._buckets or max_buckets or DEFAULT_BUCKETS
            )

    def adopt(self, sources: DataFramesByTable, replace: bool = False) -> None:
        """Import existing data by copying it into warehouse tables, preserving `seq_id` values."""
        if not replace and (conflicts := self.tables().keys() & sources.keys()):
            raise ValueError(
                f"The warehouse already has {', '.join(sorted(conflicts))}"
            )
        sources = {
            name: df.drop("entry_bucket", "write_id") for name, df in sources.items()
        }
        self.define(
            {name: build_import_fields(name, df.schema) for name, df in sources.items()}
        )
        tables = self.tables()
        self._write(
            {
                n: _PartitionOverwrite(
                    tables[n], _align_to_schema(n, tables[n], df, has_ids=True)
                )
                for n, df in sources.items()
            }
        )

    def drop_all(self) -> None:
        """Drop all tables and their data, leaving other files under the location untouched."""
        self.truncate(*self.tables())
        with self._changing() as metadata:
            metadata.dropped = sorted({*metadata.dropped, *metadata.tables})
            metadata.tables.clear()

    def truncate(self, *names: str) -> None:
        self.overwrite(
            {
                name: self.spark.range(0).drop("id")
                for name in names
                if self._root.holds(name)
            }
        )

    def overwrite(self, dfs: DataFramesByTable) -> None:
        """Overwrite the given tables in full. The new data may be derived from their current contents."""
        metadata = self._definitions()
        self._write(
            {
                name: _PartitionOverwrite(
                    metadata[name], _align_to_schema(name, metadata[name], df)
                )
                for name, df in dfs.items()
            }
        )

    def append(self, dfs: DataFramesByTable, batch: StreamBatch | None = None) -> None:
        """Append rows to tables, matching columns by name and filling missing columns with null.

        In a bronze table, each entry's rows get ascending ids in `row_no` order if that column is present. Input for
        a bucketed table is evaluated several times, so materialize it first if it is expensive to compute. `batch`
        is only supported for unbucketed tables.
        """
        metadata = self._settled(dfs)
        write_id = "-".join(map(str, batch or [uuid.uuid4().hex]))
        bucketed_dfs = {name: df for name, df in dfs.items() if metadata[name].buckets}
        if batch and bucketed_dfs:
            raise ValueError(
                "A batch may come again, so a stream must replace entries instead of appending to them"
            )
        rewrites = {
            name: _PartitionOverwrite(
                metadata[name], _align_to_schema(name, metadata[name], df), [write_id]
            )
            for name, df in dfs.items()
            if name not in bucketed_dfs
            and not self._root.holds(f"{name}/write_id={write_id}")
        }
        if bucketed_dfs:
            affected_entries = union_all(
                df.selectExpr("string(experiment_id)") for df in bucketed_dfs.values()
            )
            rewrites |= self._bucket_rewrites(
                metadata, affected_entries, bucketed_dfs, keep_entries=True
            )
        self._write(rewrites)

    def delete(self, entries: DataFrame, names: Iterable[str]) -> None:
        """Delete all rows of the given entries from the named tables."""
        tables = dict.fromkeys(names)
        self._write(self._bucket_rewrites(self._settled(tables), entries, tables))

    def replace(self, entries: DataFrame, dfs: DataFramesByTable) -> None:
        """Replace the entries' rows with new rows for those same entries. Entries with no new rows are deleted."""
        self._write(self._bucket_rewrites(self._settled(dfs), entries, dfs))

    def rebucket(self, buckets: int, *names: str) -> None:
        """Rewrite tables with a new bucket count once they outgrow the current one. Row ids are preserved."""
        metadata = self._settled(names)
        self._write(
            {
                name: _PartitionOverwrite(
                    TableDefinition(
                        metadata[name].schema, metadata[name].is_bronze, buckets
                    ),
                    self.read(name),
                )
                for name in names
                if metadata[name].buckets
            }
        )

    def _scan(
        self, name: str, table: TableDefinition, buckets: list | None = None
    ) -> DataFrame:
        if not self._root.holds(name):
            return self.spark.range(0).drop("id").to(table.schema.toNullable()).limit(0)
        df = self._read_folder(self.path(name), table)
        if buckets is not None:
            df = df.filter(
                f"entry_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return df.drop(table.partition.name)

    def _read_folder(self, path: str, table: TableDefinition) -> DataFrame:
        return self.spark.read.schema(
            StructType([*table.schema, table.partition])
        ).parquet(path)

    def _bucket_rewrites(
        self,
        metadata: WarehouseMetadata,
        entries: DataFrame,
        dfs: Mapping[str, DataFrame | None],
        keep_entries: bool = False,
    ) -> dict[str, _PartitionOverwrite]:
        """Plan the bucket rewrites: drop the entries' existing rows unless `keep_entries` is set, then add new rows."""
        if not all("experiment_id" in metadata[name].schema.names for name in dfs):
            raise ValueError(
                "Only tables with an experiment_id can be changed by entry"
            )
        entry_ids = entries.select("experiment_id")
        affected_buckets = layout.collect_entry_buckets(
            entry_ids, {metadata[name].buckets for name in dfs} - {None}
        )
        rewrites = {}
        for name, new_df in dfs.items():
            table = metadata[name]
            buckets = affected_buckets.get(metadata[name].buckets)
            df = self._scan(name, table, buckets)
            if not keep_entries:
                df = skew_join(
                    df, entry_ids.distinct(), ["experiment_id"], "left_anti"
                ).to(df.schema)
            if new_df is not None:
                df = df.unionByName(
                    _align_to_schema(name, table, new_df), allowMissingColumns=True
                )
            rewrites[name] = _PartitionOverwrite(table, df, buckets)
        return rewrites

    def _write(self, rewrites: Mapping[str, _PartitionOverwrite]) -> None:
        """Stage all tables, record the pending writes and `seq_id` high-water mark in the metadata, then publish."""
        if not rewrites:
            return
        first_id = self._settled(rewrites).last_seq_id + 1
        staging = Scratch(self.spark, "_staging", parent=self.location)
        try:
            staging_tasks = (
                partial(self._stage, rewrites[name], staging.path(name), first_id)
                for name in rewrites
            )
            last_ids = run_concurrently(self.spark, *staging_tasks)
        except BaseException:
            staging.release()
            raise
        with self._changing() as metadata:
            metadata.last_seq_id = max(metadata.last_seq_id, *last_ids)
            for name, rewrite in rewrites.items():
                metadata[name].buckets = rewrite.table.buckets
                metadata.unpublished[name] = {
                    "source": f"{staging.name}/{name}",
                    "partitions": rewrite.partitions,
                }
        self._publish(rewrites)
        staging.release()

    def _stage(self, rewrite: _PartitionOverwrite, path: str, first_id: int) -> int:
        """Write a table's new partitions to a staging directory and return the highest `seq_id`, or 0 if none."""
        table, df, partitions = rewrite

        def write_partitions(output_df: DataFrame) -> DataFrame:
            output_df.write.parquet(path, partitionBy=table.partition.name)
            if partitions is not None and self._partitions(path, table) - set(
                map(str, partitions)
            ):
                raise ValueError(
                    "New rows must belong to the entries whose rows they replace"
                )
            return self._read_folder(path, table)

        if table.buckets:
            df = layout.partition_by_entry(df, table.buckets)
        else:
            df = df.selectExpr(
                "*", f"'{partitions[0] if partitions else 0}' AS write_id"
            )
        if not table.is_bronze:
            write_partitions(df)
            return 0
        df_with_ids = layout.assign_seq_ids(df, first_id).drop(
            *_get_sort_only_columns(table, df)
        )
        return (
            write_with_metrics(df_with_ids, write_partitions, ["max(seq_id) AS last"])[
                1
            ]["last"]
            or 0
        )

    def _publish(self, names: Iterable[str]) -> None:
        """Publish any staged data for the named tables. This is idempotent."""
        metadata = self._definitions()
        if pending := [name for name in names if name in metadata.unpublished]:
            copy_tasks = (
                partial(
                    self._copy_in, name, metadata[name], **metadata.unpublished[name]
                )
                for name in pending
            )
            run_concurrently(self.spark, *copy_tasks)
            with self._changing() as metadata:
                for name in pending:
                    del metadata.unpublished[name]

    def _copy_in(
        self, name: str, table: TableDefinition, source: str, partitions: list | None
    ) -> None:
        df = self._read_folder(self.path(source), table)
        target = self.path(name)
        staged = self._partitions(self.path(source), table)
        existing = self._partitions(target, table)
        to_replace = (
            existing if partitions is None else existing & set(map(str, partitions))
        )
        if table.buckets:
            df = df.sortWithinPartitions(*layout.get_sort_columns(df))
        if not (staged or to_replace):
            return
        if to_replace == existing:
            # Write an empty partition if there is no data, so that other readers can still infer the schema.
            mode, to_clear = "static", set() if staged else {"0"}
        else:
            # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
            mode, to_clear = "dynamic", to_replace - staged
        df.write.option("partitionOverwriteMode", mode).parquet(
            target, "overwrite", table.partition.name
        )
        empty_df = df.drop(table.partition.name).limit(0)
        paths = (
            f"{target}/{table.partition.name}={partition}" for partition in to_clear
        )
        run_concurrently(
            self.spark,
            *(partial(empty_df.write.parquet, path, "overwrite") for path in paths),
        )

    def _partitions(self, path: str, table: TableDefinition) -> set[str]:
        return {
            subdir.rpartition("=")[2]
            for subdir in Folder(self.spark, path).find(f"{table.partition.name}=*")
        }

    def _settled(self, names: Iterable[str]) -> WarehouseMetadata:
        """Publish any pending writes to the named tables and return the up-to-date metadata."""
        self._publish(names)
        return self._definitions()

    def _definitions(self) -> WarehouseMetadata:
        with self._lock:
            if not self._root.holds(_DEFINITIONS_FILE):
                return WarehouseMetadata()
            return WarehouseMetadata.from_json(self._root.read_text(_DEFINITIONS_FILE))

    @contextmanager
    def _changing(self, save: bool = True) -> Iterator[WarehouseMetadata]:
        with self._lock:
            metadata = self._definitions()
            original_json = metadata.to_json()
            yield metadata
            if save and metadata.to_json() != original_json:
                self._root.write_text(_DEFINITIONS_FILE, metadata.to_json())


def _align_to_schema(
    name: str, table: TableDefinition, df: DataFrame, has_ids: bool = False
) -> DataFrame:
    """Align a DataFrame to a table's schema. New bronze rows get a null `seq_id` and keep their `row_no`."""
    if has_ids or not table.is_bronze:
        return df.selectExpr(
            *build_aligned_columns(name, table.schema.fields, df.columns)
        )
    sort_columns = _get_sort_only_columns(table, df)
    columns = build_aligned_columns(
        name, table.schema.fields[1:], df.drop(*sort_columns).columns
    )
    return df.selectExpr("bigint(NULL) AS seq_id", *columns, *sort_columns)


def _get_sort_only_columns(table: TableDefinition, df: DataFrame) -> list[str]:
    """Return the columns used only for sorting: `row_no`, if it is in the DataFrame but not the table schema."""
    return (
        ["row_no"]
        if "row_no" in df.columns and "row_no" not in table.schema.names
        else []
    )

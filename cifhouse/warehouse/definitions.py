"""Metadata persisted alongside the Parquet files: schemas, bucket counts and the last generated id."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cifhouse.spec import SpecError, validate_table_name, validate_unique_names
from cifhouse.warehouse.schemas import (
    BRONZE_KEY_FIELDS,
    BUCKETED_CONTROL_TABLES,
    find_missing_fields,
)


class NoSuchTableError(LookupError):
    """Raised when accessing a table that has been neither defined nor imported with `Warehouse.adopt`."""


@dataclass
class TableDefinition:
    """The schema and partitioning of a table.

    Attributes:
        schema: The table schema. NOT NULL constraints are enforced on every write.
        is_bronze: Whether this is a bronze table, which generates `seq_id`.
        buckets: The number of hash partitions, keyed by entry id. If None, each write gets its own partition.
    """

    schema: StructType
    is_bronze: bool
    buckets: int | None

    @property
    def partition(self) -> StructField:
        return (
            StructField("entry_bucket", IntegerType())
            if self.buckets
            else StructField("write_id", StringType())
        )


@dataclass
class WarehouseMetadata:
    """Metadata for all tables in a warehouse.

    Attributes:
        tables: Table definitions by name.
        last_seq_id: The high-water mark of `seq_id` across all tables.
        dropped: The names of dropped tables, whose truncated directories may be reused.
        unpublished: Staged writes that are not yet fully published, by table name. Each holds the `source` staging
            directory and the `partitions` to overwrite, or None to overwrite all.
    """

    tables: dict[str, TableDefinition] = field(default_factory=dict)
    last_seq_id: int = 0
    dropped: list[str] = field(default_factory=list)
    unpublished: dict[str, dict] = field(default_factory=dict)

    def __getitem__(self, name: str) -> TableDefinition:
        if name not in self.tables:
            raise NoSuchTableError(f"The warehouse has no table {name}")
        return self.tables[name]

    def define(
        self, schemas: Mapping[str, list[StructField]], num_buckets: int
    ) -> dict[str, list[StructField]]:
        """Add any missing tables and columns, and return the columns added to each table."""
        validate_unique_names(self.tables.keys() | schemas.keys(), "tables")
        added_fields = {}
        for name, fields in schemas.items():
            validate_table_name(name)
            is_bronze = fields[: len(BRONZE_KEY_FIELDS)] == BRONZE_KEY_FIELDS
            is_bucketed = is_bronze or name in BUCKETED_CONTROL_TABLES
            table = self.tables.setdefault(
                name,
                TableDefinition(
                    StructType(), is_bronze, num_buckets if is_bucketed else None
                ),
            )
            if table.is_bronze != is_bronze:
                raise SpecError(
                    f"{name} cannot be both a bronze table and a control table"
                )
            added_fields[name] = find_missing_fields(name, table.schema.fields, fields)
            table.schema = StructType(table.schema.fields + added_fields[name])
        return added_fields

    def to_json(self) -> str:
        tables = {
            name: vars(t) | {"schema": t.schema.jsonValue()}
            for name, t in self.tables.items()
        }
        return json.dumps(vars(self) | {"tables": tables})

    @classmethod
    def from_json(cls, text: str) -> WarehouseMetadata:
        data = json.loads(text)
        tables = {
            name: TableDefinition(
                **table | {"schema": StructType.fromJson(table["schema"])}
            )
            for name, table in data["tables"].items()
        }
        return cls(**data | {"tables": tables})

"""Declarative specs that map mmCIF tags to table columns and SQL types."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.errors import ParseException
from pyspark.sql.types import (
    AtomicType,
    CharType,
    DataType,
    StringType,
    StructField,
    VarcharType,
)

# Metadata columns that the library adds to bronze tables.
RESERVED_COLUMNS = (
    "seq_id",
    "experiment_id",
    "row_no",
    "row_sign",
    "write_id",
    "entry_bucket",
)


class SpecError(ValueError):
    """Raised when a spec is invalid or incompatible with its target tables."""


@dataclass(frozen=True)
class ColumnSpec:
    """An mmCIF tag and the SQL type that its values are cast to."""

    tag: str
    sql_type: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"_[^\s.]*\.\S+", self.tag):
            raise SpecError(f"{self.tag!r} is not a tag of the form _category.item")

    @property
    def name(self) -> str:
        """The column name: the tag without its category prefix, with remaining dots replaced by underscores."""
        return self.tag.partition(".")[2].replace(".", "_")

    @property
    def data_type(self) -> DataType:
        return _parse_scalar_type(self.sql_type)

    @property
    def is_converted(self) -> bool:
        return self.data_type != StringType()


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Each file's tag values are zipped into rows by position."""

    name: str
    columns: tuple[ColumnSpec, ...]

    def __post_init__(self) -> None:
        validate_table_name(self.name)
        if not self.columns:
            raise SpecError(f"{self.name} has no tags")
        names = [*RESERVED_COLUMNS, *(column.name for column in self.columns)]
        validate_unique_names(names, f"columns of {self.name}")

    @property
    def tags(self) -> list[str]:
        return [column.tag for column in self.columns]

    @property
    def fields(self) -> list[StructField]:
        return [StructField(column.name, column.data_type) for column in self.columns]


@dataclass(frozen=True)
class Spec:
    """An ordered collection of `TableSpec` objects that supports iteration and lookup by name."""

    tables: tuple[TableSpec, ...]

    def __post_init__(self) -> None:
        if not self.tables:
            raise SpecError("A spec needs at least one table")
        validate_unique_names(self.names, "tables")

    @classmethod
    def of(cls, tables: Mapping[str, Mapping[str, str]]) -> Spec:
        """Build a spec from `{table: {tag: SQL type}}`, preserving order."""
        return cls(
            tuple(
                TableSpec(
                    name,
                    tuple(ColumnSpec(tag, sql_type) for tag, sql_type in tags.items()),
                )
                for name, tags in tables.items()
            )
        )

    @classmethod
    def from_json_file(cls, path: str | Path) -> Spec:
        return cls.of(json.loads(Path(path).read_text(encoding="utf-8")))

    def __iter__(self) -> Iterator[TableSpec]:
        return iter(self.tables)

    def __getitem__(self, name: str) -> TableSpec:
        return {table.name: table for table in self}[name]

    @property
    def names(self) -> list[str]:
        return [table.name for table in self]

    @property
    def tags(self) -> list[str]:
        return [tag for table in self for tag in table.tags]

    def only(self, *names: str) -> Spec:
        return Spec(tuple(self[name] for name in names))

    def widened(self, additions: Mapping[str, Mapping[str, str]]) -> Spec:
        """Return a copy of this spec extended with additional columns, tables, or both."""
        columns_by_table = {table.name: table.columns for table in self}
        for table in Spec.of(additions):
            columns_by_table[table.name] = (
                columns_by_table.get(table.name, ()) + table.columns
            )
        return Spec(
            tuple(
                TableSpec(name, columns) for name, columns in columns_by_table.items()
            )
        )


def validate_table_name(name: str) -> None:
    """Check that a table name is also safe to use as its directory and view name."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise SpecError(f"{name!r} is not a valid table name")


def validate_unique_names(names: Iterable[str], description: str) -> None:
    """Check that names are unique ignoring case, since Spark resolves them case-insensitively."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SpecError(
            f"Names collide among the {description}: {', '.join(duplicates)}"
        )


@cache
def _parse_scalar_type(sql_type: str) -> DataType:
    try:
        data_type = DataType.fromDDL(sql_type)
    except ParseException as error:
        raise SpecError(f"{sql_type!r} is not a SQL type") from error
    if not isinstance(data_type, AtomicType):
        raise SpecError(f"A value of a file cannot be converted to {sql_type}")
    return StringType() if isinstance(data_type, CharType | VarcharType) else data_type


# The standard bronze tables: mmCIF dictionary tags with their SQL types, in column order.
DEFAULT_SPEC = Spec.of(
    {
        "bronze_entity": {
            "_entity.id": "string",
            "_entity.details": "string",
            "_entity.formula_weight": "double",
            "_entity.pdbx_description": "string",
            "_entity.pdbx_ec": "string",
            "_entity.type": "string",
            "_entity.pdbx_fragment": "string",
            "_entity.pdbx_mutation": "string",
            "_entity.pdbx_number_of_molecules": "int",
            "_entity.src_method": "string",
        },
        "bronze_obs_spr": {
            "_pdbx_database_PDB_obs_spr.pdb_id": "string",
            "_pdbx_database_PDB_obs_spr.replace_pdb_id": "string",
            "_pdbx_database_PDB_obs_spr.date": "timestamp",
            "_pdbx_database_PDB_obs_spr.details": "string",
            "_pdbx_database_PDB_obs_spr.id": "string",
        },
        "bronze_entity_poly_seq": {
            "_entity_poly_seq.entity_id": "string",
            "_entity_poly_seq.mon_id": "string",
            "_entity_poly_seq.num": "int",
            "_entity_poly_seq.hetero": "string",
        },
        "bronze_chem_comp": {
            "_chem_comp.id": "string",
            "_chem_comp.formula": "string",
            "_chem_comp.formula_weight": "double",
            "_chem_comp.mon_nstd_flag": "string",
            "_chem_comp.name": "string",
            "_chem_comp.pdbx_synonyms": "string",
            "_chem_comp.type": "string",
        },
        "bronze_exptl": {
            "_exptl.entry_id": "string",
            "_exptl.method": "string",
        },
    }
)

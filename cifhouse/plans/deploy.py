"""Create warehouse tables and evolve their schemas as the spec grows."""

import logging

from pyspark.sql.types import StructField

from cifhouse.spec import DEFAULT_SPEC, Spec, SpecError, validate_unique_names
from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import (
    BRONZE_KEY_FIELDS,
    CONTROL_FIELDS,
    REGISTRY,
    WORKLIST,
    get_control_schemas,
)

log = logging.getLogger(__name__)


def deploy(
    warehouse: Warehouse, spec: Spec = DEFAULT_SPEC, reset: bool = False
) -> list[str]:
    """Create the worklist, the registry and the bronze tables, and return the names of all tables.

    Bronze tables start with their two key columns; a refresh adds the rest. Existing tables are dropped
    only if `reset` is true.
    """
    bronze_schemas = dict.fromkeys(get_bronze_schemas(spec), BRONZE_KEY_FIELDS)
    if reset:
        warehouse.drop_all()
    warehouse.define(get_control_schemas(WORKLIST, REGISTRY) | bronze_schemas)
    return sorted(warehouse.tables())


def get_bronze_schemas(spec: Spec) -> dict[str, list[StructField]]:
    """Return the spec's table schemas, including key columns, in the format `Warehouse.define` expects."""
    validate_unique_names([*CONTROL_FIELDS, *spec.names], "bronze and control tables")
    return {table.name: BRONZE_KEY_FIELDS + table.fields for table in spec}


def validate_spec(warehouse: Warehouse, spec: Spec, load_spec: Spec) -> None:
    """Fail fast if `load_spec` needs an incompatible schema change or omits an existing table of `spec`."""
    warehouse.define(get_bronze_schemas(load_spec), dry_run=True)
    if (
        omitted_tables := (set(spec.names) - set(load_spec.names))
        & warehouse.tables().keys()
    ):
        raise SpecError(
            f"The registry would no longer describe {', '.join(sorted(omitted_tables))}"
        )


def evolve_schema(warehouse: Warehouse, spec: Spec) -> dict[str, list[StructField]]:
    """Add the spec's missing tables and columns to the warehouse, and return the added columns.

    Nothing is dropped, retyped or backfilled: new columns are null for an entry until it is reloaded.
    """
    added_fields = warehouse.define(get_bronze_schemas(spec))
    for table_name, fields in added_fields.items():
        for field in fields:
            log.info(
                "Added %s.%s as %s",
                table_name,
                field.name,
                field.dataType.simpleString(),
            )
    return added_fields

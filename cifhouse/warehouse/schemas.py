"""Control table schemas, and helpers for schema enforcement and evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cifhouse.functions.quoting import identifier, literal
from cifhouse.spec import SpecError, validate_unique_names

WORKLIST = "worklist"
REGISTRY = "registry"
CHANGE_LOG = "change_log"
OUTCOMES = "outcomes"
REJECTS = "rejects"
STAGE_TIMINGS = "stage_timings"
# Records the source fetch of each load that has one.
LOADED_FETCHES = "loaded_fetches"

# These tables are updated per entry, so they are bucketed like the bronze tables.
BUCKETED_CONTROL_TABLES = (REGISTRY, LOADED_FETCHES)

NULL_VIOLATION_MESSAGE = "A required column holds a null"

_ENTRY_ID_FIELD = StructField("experiment_id", StringType())
_LOAD_RECORD_FIELDS = [
    StructField("experiment_id", StringType(), nullable=False),
    StructField("run_ts", TimestampType(), nullable=False),
    StructField("hash_sum", StringType(), nullable=False),
]
_REQUEST_FIELDS = [
    _ENTRY_ID_FIELD,
    StructField("run_ts", TimestampType()),
    StructField("worklist_rows", LongType()),
    StructField("fetch_id", LongType()),
    StructField("status", StringType()),
]

BRONZE_KEY_FIELDS = [StructField("seq_id", LongType()), _ENTRY_ID_FIELD]
CONTROL_FIELDS = {
    WORKLIST: [_ENTRY_ID_FIELD, StructField("is_forced", BooleanType())],
    REGISTRY: _LOAD_RECORD_FIELDS,
    CHANGE_LOG: _LOAD_RECORD_FIELDS,
    LOADED_FETCHES: [
        *_LOAD_RECORD_FIELDS,
        StructField("fetched_ts", TimestampType()),
        StructField("fetch_id", LongType()),
    ],
    OUTCOMES: [*_REQUEST_FIELDS, StructField("hash_sum", StringType())],
    REJECTS: [*_REQUEST_FIELDS, StructField("reason", StringType())],
    STAGE_TIMINGS: [
        StructField("timing_id", LongType(), nullable=False),
        StructField("run_id", LongType(), nullable=False),
        _ENTRY_ID_FIELD,
        StructField("stage", StringType(), nullable=False),
        StructField("table_name", StringType()),
        StructField("started_ts", TimestampType(), nullable=False),
        StructField("elapsed_s", DoubleType()),
    ],
}


def get_control_schemas(*names: str) -> dict[str, list[StructField]]:
    """Return the schemas of the named control tables in the format that `Warehouse.define` expects."""
    return {name: CONTROL_FIELDS[name] for name in names}


def build_import_fields(
    table_name: str, source_schema: StructType
) -> list[StructField]:
    """Return the fields of an imported table: those the library declares, then the remaining source fields."""
    is_bronze = all(field.name in source_schema.names for field in BRONZE_KEY_FIELDS)
    declared_fields = (
        BRONZE_KEY_FIELDS if is_bronze else CONTROL_FIELDS.get(table_name, [])
    )
    declared_names = {field.name for field in declared_fields}
    return declared_fields + [
        field for field in source_schema.fields if field.name not in declared_names
    ]


def read_existing_parquet(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read Parquet data with the library's types. Partition type inference would parse the id `100D` as a number."""
    schema = StructType(
        build_import_fields(table_name, spark.read.parquet(path).schema)
    )
    return spark.read.schema(schema).parquet(path)


def find_missing_fields(
    table_name: str, existing: list[StructField], requested: list[StructField]
) -> list[StructField]:
    """Return the requested fields that a table lacks. Schema evolution is additive, so type or case changes raise."""
    existing_types = {field.name: field.dataType for field in existing}
    for field in requested:
        if existing_types.get(field.name, field.dataType) != field.dataType:
            raise SpecError(
                f"{table_name}.{field.name} is stored as {existing_types[field.name].simpleString()} "
                f"and cannot become {field.dataType.simpleString()}"
            )
    missing = [field for field in requested if field.name not in existing_types]
    validate_unique_names(
        [field.name for field in existing + missing], f"columns of {table_name}"
    )
    return missing


def build_aligned_columns(
    table_name: str, fields: list[StructField], input_columns: list[str]
) -> list[str]:
    """Build expressions that reorder and cast input columns to a table's schema, filling missing ones with null.

    NOT NULL checks are embedded in the written values, so the optimizer cannot prune them.
    """
    unknown_columns = set(input_columns) - {field.name for field in fields}
    if unknown_columns:
        raise ValueError(
            f"{table_name} has no writable column {', '.join(sorted(unknown_columns))}"
        )
    expressions = []
    for field in fields:
        source = identifier(field.name) if field.name in input_columns else "NULL"
        value = f"CAST({source} AS {field.dataType.simpleString()})"
        if not field.nullable:
            message = literal(f"{NULL_VIOLATION_MESSAGE}: {table_name}.{field.name}")
            value = f"coalesce({value}, raise_error({message}))"
        expressions.append(f"{value} AS {identifier(field.name)}")
    return expressions


def find_null_violations(df: DataFrame, fields: list[StructField]) -> DataFrame:
    """Return the rows that violate a NOT NULL constraint, listing the offending columns in `null_columns`."""
    null_checks = ", ".join(
        f"if({identifier(field.name)} IS NULL, {literal(field.name)}, NULL)"
        for field in fields
        if not field.nullable
    )
    return df.selectExpr(
        "*", f"array_compact(array({null_checks})) AS null_columns"
    ).filter("array_size(null_columns) > 0")

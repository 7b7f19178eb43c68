"""Queries for each stage of extracting rows from the fetched documents, from raw strings to typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField

from cifhouse.functions.values import cast_value, nullify_placeholder
from cifhouse.operators import extract
from cifhouse.plans.deploy import get_bronze_schemas
from cifhouse.plans.fill import fill_from_fetches
from cifhouse.queries.shared_sql import PARSED_CTE, parsed
from cifhouse.sources.dataset import Dataset
from cifhouse.spec import DEFAULT_SPEC, Spec

# Custom spec for tables outside the default spec: the unit cell, the revision history and the atoms.
CRYSTAL_SPEC = Spec.of(
    {
        "cell": {
            "_cell.length_a": "decimal(9,3)",
            "_cell.length_b": "decimal(9,3)",
            "_cell.length_c": "decimal(9,3)",
        },
        "revisions": {
            "_pdbx_audit_revision_history.ordinal": "int",
            "_pdbx_audit_revision_history.revision_date": "date",
        },
        "atoms": {
            "_atom_site.id": "bigint",
            "_atom_site.label_atom_id": "string",
            "_atom_site.Cartn_x": "double",
        },
    }
)


def _extract_raw_rows(data: Dataset, table_name: str) -> DataFrame:
    """Extract a table's raw rows from every document that is valid for that table."""
    valid_fetches = extract.parse(data.fetches(), DEFAULT_SPEC.only(table_name)).filter(
        extract.IS_VALID
    )
    raw_rows = extract.extract_raw_rows(
        valid_fetches, DEFAULT_SPEC[table_name], "fetch_id", "experiment_id"
    )
    return raw_rows.selectExpr("fetch_id", "row_no", "* EXCEPT (fetch_id, row_no)")


def _build_raw_rows_sql(table_name: str) -> str:
    return f"""
WITH {PARSED_CTE},
usable AS (
    SELECT * FROM raw_{table_name}
    WHERE fetch_id IN (SELECT fetch_id FROM extents WHERE table_name = '{table_name}' AND min_length = max_length))"""


def category_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every document's molecule rows as raw strings, before any cleaning."""
    return _extract_raw_rows(Dataset(spark, data_dir), "bronze_entity")


CATEGORY_EXTRACT_SQL = f"{_build_raw_rows_sql('bronze_entity')} SELECT * FROM usable"


def missing_tag_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every document's component rows as raw strings, where a null always indicates a missing tag."""
    return _extract_raw_rows(Dataset(spark, data_dir), "bronze_chem_comp")


MISSING_TAG_FILL_SQL = f"{_build_raw_rows_sql('bronze_chem_comp')} SELECT * FROM usable"


def tag_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every document's method rows with the requested ID, and flag whether the file's `entry_id` matches."""
    raw_rows = _extract_raw_rows(Dataset(spark, data_dir), "bronze_exptl")
    return raw_rows.selectExpr("*", "entry_id <=> experiment_id AS ids_agree")


TAG_ENTRY_SQL = f"""{_build_raw_rows_sql("bronze_exptl")}
SELECT *, entry_id IS NOT DISTINCT FROM experiment_id AS ids_agree FROM usable"""


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every document's supersession records as strings, converting the `?` and `.` placeholders to null."""
    columns = DEFAULT_SPEC["bronze_obs_spr"].columns
    cleaned = (
        f"{nullify_placeholder(column.name)} AS {column.name}" for column in columns
    )
    return _extract_raw_rows(Dataset(spark, data_dir), "bronze_obs_spr").selectExpr(
        "fetch_id", "row_no", *cleaned
    )


NULL_SENTINELS_SQL = f"""{_build_raw_rows_sql("bronze_obs_spr")}
SELECT fetch_id, row_no, nullif(nullif(COLUMNS(* EXCLUDE (fetch_id, row_no, experiment_id)), '?'), '.')
FROM usable"""


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's weight and copy count as both raw strings and typed values."""
    exprs = [
        expression
        for column in DEFAULT_SPEC["bronze_entity"].columns
        if column.is_converted
        for expression in (
            f"{column.name} AS raw_{column.name}",
            f"{cast_value(column.name, column.data_type)} AS {column.name}",
        )
    ]
    return _extract_raw_rows(Dataset(spark, data_dir), "bronze_entity").selectExpr(
        "fetch_id", "row_no", *exprs
    )


TYPED_CAST_SQL = f"""{_build_raw_rows_sql("bronze_entity")}
SELECT fetch_id, row_no, usable.formula_weight AS raw_formula_weight, typed.formula_weight,
       usable.pdbx_number_of_molecules AS raw_pdbx_number_of_molecules, typed.pdbx_number_of_molecules
FROM usable JOIN typed_bronze_entity AS typed USING (fetch_id, row_no)"""


def _extract_latest_rows(data: Dataset, table_name: str) -> DataFrame:
    """Extract a table's typed rows from each entry's latest valid document."""
    latest_fetches = extract.get_latest_valid_fetches(
        extract.parse(data.fetches(), DEFAULT_SPEC, kept=[table_name])
    )
    return extract.extract_typed_rows(
        latest_fetches, DEFAULT_SPEC[table_name], "experiment_id"
    )


def _build_latest_rows_sql(table_name: str) -> str:
    return f"""
WITH {PARSED_CTE}
SELECT experiment_id, * EXCLUDE (fetch_id, experiment_id) FROM typed_{table_name} SEMI JOIN winners USING (fetch_id)"""


def bronze_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the molecules from each entry's latest valid document."""
    return _extract_latest_rows(Dataset(spark, data_dir), "bronze_entity")


BRONZE_ENTITY_SQL = _build_latest_rows_sql("bronze_entity")


def bronze_obs_spr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the supersession records from each entry's latest valid document."""
    return _extract_latest_rows(Dataset(spark, data_dir), "bronze_obs_spr")


BRONZE_OBS_SPR_SQL = _build_latest_rows_sql("bronze_obs_spr")


def bronze_entity_poly_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the polymer positions from each entry's latest valid document."""
    return _extract_latest_rows(Dataset(spark, data_dir), "bronze_entity_poly_seq")


BRONZE_ENTITY_POLY_SEQ_SQL = _build_latest_rows_sql("bronze_entity_poly_seq")


def bronze_chem_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chemical components from each entry's latest valid document."""
    return _extract_latest_rows(Dataset(spark, data_dir), "bronze_chem_comp")


BRONZE_CHEM_COMP_SQL = _build_latest_rows_sql("bronze_chem_comp")


def bronze_exptl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the experimental methods from each entry's latest valid document."""
    return _extract_latest_rows(Dataset(spark, data_dir), "bronze_exptl")


BRONZE_EXPTL_SQL = _build_latest_rows_sql("bronze_exptl")


def spec_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the tables of a custom spec, parsing each document once, and return their union."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    row_no_field = StructField("row_no", IntegerType())
    warehouse.define(
        {
            name: [*fields, row_no_field]
            for name, fields in get_bronze_schemas(CRYSTAL_SPEC).items()
        }
    )
    fill_from_fetches(warehouse, data.fetches(), CRYSTAL_SPEC)

    payload_expr = "* EXCEPT (seq_id, experiment_id, row_no)"
    tables = [
        df.selectExpr(
            f"'{name}' AS table_name", "experiment_id", "row_no", payload_expr
        )
        for name, df in warehouse.read_all(CRYSTAL_SPEC.names).items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return combined.toDF(*map(str.lower, combined.columns))


SPEC_FANOUT_SQL = f"""
WITH {parsed(CRYSTAL_SPEC)}
SELECT table_name, experiment_id, row_no, length_a, length_b, length_c, ordinal, revision_date, id,
       label_atom_id, Cartn_x AS cartn_x
FROM (SELECT 'cell' AS table_name, * FROM typed_cell
      UNION ALL BY NAME SELECT 'revisions' AS table_name, * FROM typed_revisions
      UNION ALL BY NAME SELECT 'atoms' AS table_name, * FROM typed_atoms)
SEMI JOIN winners USING (fetch_id)"""

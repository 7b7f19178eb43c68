"""Queries that create, evolve, modify and inspect warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.functions.quoting import string_literals
from cifhouse.operators import extract, worklist
from cifhouse.operators.grouping import aggregate, union_tables
from cifhouse.operators.joins import skew_join, prefilter_by_key_hash
from cifhouse.operators.ordering import number_rows
from cifhouse.plans import listings
from cifhouse.plans.deploy import deploy, evolve_schema
from cifhouse.plans.fill import fill_from_fetches
from cifhouse.plans.publish import (
    QUARANTINE_REASON_COLUMN,
    publish_current,
    quarantine_table_name,
)
from cifhouse.queries.readback import with_old_seq_id
from cifhouse.queries.shared_sql import ENTRIES_CTE, PARSED_CTE, STORED_ROWS_CTE
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.dataset import Dataset
from cifhouse.spec import DEFAULT_SPEC
from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import CHANGE_LOG, REGISTRY, WORKLIST


def deploy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and list the columns of the resulting empty tables."""
    warehouse = Dataset(spark, data_dir).sandbox(WORKLIST, REGISTRY, CHANGE_LOG)
    deploy(warehouse, reset=True)
    return listings.describe_columns(Warehouse(spark, warehouse.location)).drop(
        "filled_rows"
    )


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the stored schemas to match the spec plus a new cell length table, and list all columns."""
    warehouse = Dataset(spark, data_dir).sandbox(*DEFAULT_SPEC.names)
    added_fields = evolve_schema(
        warehouse,
        DEFAULT_SPEC.widened({"bronze_cell": {"_cell.length_a": "decimal(9,3)"}}),
    )
    added_names = string_literals(
        f"{name}.{field.name}"
        for name, fields in added_fields.items()
        for field in fields
    )
    return listings.describe_columns(Warehouse(spark, warehouse.location)).selectExpr(
        "table_name",
        "column_name",
        "column_no",
        "column_type",
        f"table_name || '.' || column_name IN ({added_names}) AS was_added",
        "row_count",
        "filled_rows",
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `bronze_entity` after evolving it to the current spec. Added columns are null for existing rows."""
    warehouse = Dataset(spark, data_dir).sandbox("bronze_entity")
    evolve_schema(warehouse, DEFAULT_SPEC.only("bronze_entity"))
    return warehouse.read("bronze_entity")


TABLE_SCAN_SQL = "SELECT *, NULL::VARCHAR AS pdbx_fragment, NULL::VARCHAR AS pdbx_mutation FROM bronze_entity"


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the change log's entries from every bronze table and count the remaining rows per table and entry."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*DEFAULT_SPEC.names)
    warehouse.delete(dataset.table(CHANGE_LOG), DEFAULT_SPEC.names)
    return aggregate(
        union_tables(warehouse.read_all(DEFAULT_SPEC.names), "experiment_id", "seq_id"),
        ["table_name", "experiment_id"],
        "count(*) AS row_count",
        "min(seq_id) AS min_seq_id",
        "max(seq_id) AS max_seq_id",
    )


DELETE_BY_KEY_SQL = f"""
WITH {STORED_ROWS_CTE}
SELECT table_name, experiment_id, count(*) AS row_count, min(seq_id) AS min_seq_id, max(seq_id) AS max_seq_id
FROM stored ANTI JOIN change_log USING (experiment_id) GROUP BY ALL"""


def insert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows for fetched entries not yet in `bronze_entity`, matching a subset of its columns by name."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("bronze_entity")
    table_spec = DEFAULT_SPEC["bronze_entity"]
    last_seq_id = warehouse.last_seq_id
    existing_ids = warehouse.read("bronze_entity").select("experiment_id").distinct()
    new_fetch_keys = skew_join(
        dataset.fetches().select("experiment_id", "fetch_id"),
        existing_ids,
        ["experiment_id"],
        "left_anti",
    )
    parsed_fetches = extract.parse(
        prefilter_by_key_hash(dataset.fetches(), new_fetch_keys, "fetch_id"),
        DEFAULT_SPEC,
        kept=[table_spec.name],
    )
    with Scratch(spark, "insert") as scratch:
        latest_fetches = scratch.store(
            extract.get_latest_valid_fetches(parsed_fetches).join(
                existing_ids, "experiment_id", "left_anti"
            )
        )
        new_rows = extract.extract_typed_rows(
            latest_fetches, table_spec, "experiment_id"
        )
        warehouse.append(
            {
                "bronze_entity": new_rows.select(
                    "type", "formula_weight", "id", "experiment_id"
                )
            }
        )
    output_columns = [
        "seq_id",
        "experiment_id",
        "id",
        "type",
        "formula_weight",
        "pdbx_description",
    ]
    return with_old_seq_id(
        warehouse.read("bronze_entity").select(*output_columns), last_seq_id
    )


INSERT_BY_NAME_SQL = f"""
WITH {PARSED_CTE}
SELECT experiment_id, seq_id AS old_seq_id, id, type, formula_weight, pdbx_description FROM bronze_entity
UNION ALL
SELECT experiment_id, NULL, id, type, formula_weight, NULL
FROM typed_bronze_entity SEMI JOIN winners USING (fetch_id) ANTI JOIN bronze_entity USING (experiment_id)"""


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each fetched entry's rows with those from its latest valid fetch, regardless of the registry."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*DEFAULT_SPEC.names)
    last_seq_id = warehouse.last_seq_id
    fill_from_fetches(warehouse, dataset.fetches())

    rows_before = union_tables(
        dataset.bronze(), "experiment_id", "bigint(NULL) AS id_after"
    )
    rows_after = union_tables(
        warehouse.read_all(DEFAULT_SPEC.names), "experiment_id", "seq_id AS id_after"
    )
    return aggregate(
        rows_before.unionByName(rows_after),
        ["table_name", "experiment_id"],
        "count_if(id_after IS NULL) AS rows_before",
        "count(id_after) AS rows_after",
        f"count_if(id_after <= {last_seq_id}L) AS kept_rows",
    )


REPLACE_BY_KEY_SQL = f"""
WITH {PARSED_CTE}, {STORED_ROWS_CTE},
counted AS (
    SELECT table_name, experiment_id, 1 AS old_rows, 0 AS new_rows,
           (experiment_id NOT IN (SELECT experiment_id FROM winners))::INT AS kept
    FROM stored
    UNION ALL
    SELECT table_name, experiment_id, 0, max_length, 0
    FROM extents JOIN winners USING (fetch_id) WHERE max_length > 0)
SELECT table_name, experiment_id, sum(old_rows)::BIGINT AS rows_before,
       sum(kept + new_rows)::BIGINT AS rows_after, sum(kept)::BIGINT AS kept_rows
FROM counted GROUP BY ALL"""


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the largest table, partitioned by entry, and read back the worklist entries."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("bronze_entity_poly_seq")
    return warehouse.read_entries(
        "bronze_entity_poly_seq", worklist.entries(dataset.table(WORKLIST))
    )


PARTITIONED_WRITE_SQL = f"""
WITH {ENTRIES_CTE} SELECT * FROM bronze_entity_poly_seq SEMI JOIN entries USING (experiment_id)"""


def publish_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current entries' deduplicated rows, and count published and quarantined rows per table and entry."""
    dataset = Dataset(spark, data_dir)
    target = dataset.sandbox()
    publish_current(dataset.table(REGISTRY), dataset.bronze(), target)
    quarantine_tables = {
        name: target.read(quarantine_table_name(name)) for name in DEFAULT_SPEC.names
    }
    published_rows = union_tables(
        target.read_all(DEFAULT_SPEC.names),
        "experiment_id",
        "'current' AS entry_state",
        "seq_id",
    )
    quarantined_rows = union_tables(
        quarantine_tables,
        "experiment_id",
        f"replace({QUARANTINE_REASON_COLUMN}, 'doubled', 'current')",
        "bigint(NULL)",
    )
    return aggregate(
        published_rows.union(quarantined_rows),
        ["table_name", "experiment_id", "entry_state"],
        "count(seq_id) AS published_rows",
        "count_if(seq_id IS NULL) AS set_aside_rows",
        "min(seq_id) AS min_seq_id",
        "max(seq_id) AS max_seq_id",
    )


_DISTINCT_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, experiment_id, first_id, copies
        FROM (SELECT * EXCLUDE (seq_id), min(seq_id) AS first_id, count(*) AS copies FROM {name} GROUP BY ALL)"""
    for name in DEFAULT_SPEC.names
)

PUBLISH_CURRENT_ENTRIES_SQL = rf"""
WITH replaced AS (
    SELECT upper(pdb_id) AS new_id, unnest(regexp_extract_all(upper(replace_pdb_id), '[^, \t-\r]+')) AS old_id
    FROM bronze_obs_spr),
judged AS (
    SELECT *, CASE WHEN experiment_id NOT IN (SELECT experiment_id FROM registry) THEN 'unregistered'
                   WHEN experiment_id IN (SELECT old_id FROM replaced WHERE old_id != new_id) THEN 'superseded'
                   ELSE 'current' END AS entry_state
    FROM ({_DISTINCT_ROWS_SQL}))
SELECT table_name, experiment_id, entry_state, count(published_id) AS published_rows,
       (sum(copies) - count(published_id))::BIGINT AS set_aside_rows,
       min(published_id) AS min_seq_id, max(published_id) AS max_seq_id
FROM (SELECT *, if(entry_state = 'current', first_id, NULL) AS published_id FROM judged) GROUP BY ALL"""


def chem_comp_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored chemical components, numbered in component ID order."""
    components = Dataset(spark, data_dir).table("bronze_chem_comp")
    return number_rows(components, ["id", "experiment_id", "seq_id"], "list_position")


CHEM_COMP_BY_ID_SQL = """
SELECT row_number() OVER (ORDER BY id NULLS FIRST, experiment_id, seq_id) AS list_position, *
FROM bronze_chem_comp"""


def inspect_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register SQL views for the registry and bronze tables, export the tables, and summarize each export."""
    table_names = [REGISTRY, *DEFAULT_SPEC.names]
    warehouse = Dataset(spark, data_dir).sandbox(*table_names)
    warehouse.register_views()
    return listings.summarize_tables(
        listings.export(warehouse, table_names, Scratch(spark, "export").location)
    )


INSPECT_WAREHOUSE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, (SELECT count(*)::INT FROM (DESCRIBE {name})) AS column_count,
       coalesce(sum(entry_rows), 0)::BIGINT AS row_count, count(*) AS entries,
       coalesce(max(entry_rows), 0) AS largest_entry_rows, coalesce(sum(null_cells), 0)::BIGINT AS null_cells
FROM (SELECT count(*) AS entry_rows, sum(len(cells) - list_count(cells)) AS null_cells
      FROM (SELECT experiment_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM {name})
      GROUP BY experiment_id)""" for name in (REGISTRY, *DEFAULT_SPEC.names))

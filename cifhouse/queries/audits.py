"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.quality import stored
from cifhouse.queries.shared_sql import STORED_ROWS_CTE
from cifhouse.sources.archive import TableArchive
from cifhouse.sources.dataset import Dataset
from cifhouse.spec import DEFAULT_SPEC


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry, change log and bronze tables for inconsistencies from interrupted or duplicate runs."""
    data = Dataset(spark, data_dir)
    return stored.audit(data.table("registry"), data.table("change_log"), data.bronze())


_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT experiment_id
        FROM (SELECT * EXCLUDE (seq_id) FROM {name} EXCEPT ALL SELECT DISTINCT * EXCLUDE (seq_id) FROM {name})"""
    for name in DEFAULT_SPEC.names
)

WAREHOUSE_AUDIT_SQL = f"""
WITH {STORED_ROWS_CTE}
SELECT experiment_id, 'registered_twice' AS finding, count(*) AS row_count
FROM registry GROUP BY 1 HAVING count(*) > 1
UNION ALL SELECT experiment_id, 'unmerged', count(*)
FROM change_log ANTI JOIN registry USING (experiment_id, run_ts, hash_sum) GROUP BY 1
UNION ALL SELECT experiment_id, 'unregistered_rows', count(*)
FROM stored ANTI JOIN registry USING (experiment_id) GROUP BY 1
UNION ALL SELECT DISTINCT experiment_id, 'no_molecules', 0
FROM registry ANTI JOIN bronze_entity USING (experiment_id)
UNION ALL SELECT experiment_id, 'repeated_rows', count(*) FROM ({_DUPLICATE_ROWS_SQL}) GROUP BY 1"""


def reconcile_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that a refresh would skip even though their stored rows no longer match the source file."""
    data = Dataset(spark, data_dir)
    return stored.reconcile(
        TableArchive(data.archive()),
        data.table("registry"),
        data.bronze(),
        DEFAULT_SPEC,
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations between the bronze tables."""
    table_names = [
        "bronze_entity_poly_seq",
        "bronze_entity",
        "bronze_chem_comp",
        "bronze_exptl",
    ]
    return stored.find_dangling_references(Dataset(spark, data_dir).tables(table_names))


DANGLING_REFERENCES_SQL = """
SELECT experiment_id, check_name, bad_value, count(*) AS row_count
FROM (SELECT experiment_id, 'unknown_entity' AS check_name, entity_id AS bad_value
      FROM bronze_entity_poly_seq s
      ANTI JOIN bronze_entity e ON e.experiment_id = s.experiment_id AND e.id = s.entity_id
      UNION ALL
      SELECT experiment_id, 'unknown_component', mon_id FROM bronze_entity_poly_seq s
      ANTI JOIN bronze_chem_comp c ON c.experiment_id = s.experiment_id AND c.id = s.mon_id
      UNION ALL
      SELECT experiment_id, 'polymer_without_sequence', id FROM bronze_entity e
      ANTI JOIN bronze_entity_poly_seq s ON e.experiment_id = s.experiment_id AND e.id = s.entity_id
      WHERE type = 'polymer'
      UNION ALL
      SELECT experiment_id, 'foreign_entry_id', entry_id FROM bronze_exptl WHERE entry_id != experiment_id)
WHERE bad_value IS NOT NULL GROUP BY ALL"""


def sequence_numbering_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polymers whose positions are not numbered consecutively from 1."""
    return stored.find_numbering_errors(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )


SEQUENCE_NUMBERING_CHECK_SQL = """
WITH undeclared AS (
    SELECT experiment_id, entity_id, num, num AS undeclared_num FROM bronze_entity_poly_seq GROUP BY ALL
    HAVING count(DISTINCT mon_id) > 1 AND count(*) FILTER (hetero = 'y') = 0)
SELECT experiment_id, entity_id, min(num) AS first_num, max(num) AS last_num,
       coalesce(max(num)::BIGINT - min(num) + 1 - count(DISTINCT num), 0) AS missing_positions,
       count(*) - count(num) AS unnumbered_rows, count(DISTINCT undeclared_num) AS undeclared_positions
FROM bronze_entity_poly_seq LEFT JOIN undeclared USING (experiment_id, entity_id, num)
WHERE entity_id IS NOT NULL GROUP BY experiment_id, entity_id
HAVING first_num IS DISTINCT FROM 1 OR missing_positions > 0 OR unnumbered_rows > 0 OR undeclared_positions > 0"""

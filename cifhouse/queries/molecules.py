"""Summary queries for entries, chemical components, enzymes and experimental methods."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics import entries, molecules
from cifhouse.sources.dataset import Dataset


def entry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one searchable summary row per loaded entry."""
    data = Dataset(spark, data_dir)
    return entries.summarize_entries(data.table("registry"), data.bronze())


ENTRY_SUMMARY_SQL = """
SELECT entry AS experiment_id, last_run_ts,
       (SELECT coalesce(list_sort(list_distinct(list(upper(method)))), [])
        FROM bronze_exptl WHERE experiment_id = entry) AS methods,
       (SELECT count(*) FROM bronze_entity WHERE experiment_id = entry AND type = 'polymer') AS polymers,
       (SELECT count(*) FROM bronze_entity WHERE experiment_id = entry AND type = 'non-polymer') AS ligands,
       (SELECT sum(formula_weight * pdbx_number_of_molecules)
        FROM bronze_entity WHERE experiment_id = entry) AS total_weight,
       (SELECT count(*) FROM bronze_entity_poly_seq WHERE experiment_id = entry) AS residues,
       (SELECT count(DISTINCT id) FROM bronze_chem_comp WHERE experiment_id = entry) AS components,
       (SELECT max(date) FROM bronze_obs_spr WHERE experiment_id = entry) AS last_replacement_ts
FROM (SELECT experiment_id AS entry, max(run_ts) AS last_run_ts FROM registry GROUP BY 1)"""


def component_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chemical components across entries into a lookup table with one row per component."""
    return molecules.consolidate_components(
        Dataset(spark, data_dir).table("bronze_chem_comp")
    )


_MODE_COLUMNS_SQL = ", ".join(
    f"""(SELECT {column} FROM bronze_chem_comp WHERE id = listed.id AND {column} IS NOT NULL
         GROUP BY 1 ORDER BY count(DISTINCT experiment_id) DESC, 1 LIMIT 1) AS {column}"""
    for column in ("name", "formula", "type", "formula_weight")
)

COMPONENT_DICTIONARY_SQL = f"""
SELECT id, entries, {_MODE_COLUMNS_SQL}, name_variants, weight_variants
FROM (SELECT id, count(DISTINCT experiment_id) AS entries, count(DISTINCT name) AS name_variants,
             count(DISTINCT formula_weight) AS weight_variants
      FROM bronze_chem_comp WHERE id IS NOT NULL GROUP BY id) AS listed"""


def enzyme_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count molecules and entries at every level of the Enzyme Commission (EC) number hierarchy."""
    return molecules.count_by_enzyme_class(
        Dataset(spark, data_dir).table("bronze_entity")
    )


ENZYME_CLASS_ROLLUP_SQL = r"""
WITH pieces AS (SELECT seq_id, experiment_id, trim(unnest(string_split(pdbx_ec, ',')), ' ') AS piece
                FROM bronze_entity),
levels AS (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM pieces
           WHERE regexp_full_match(piece, '(\d+|-)(\.(\d+|-)){3}'))
SELECT array_to_string(string_split(piece, '.')[:depth], '.') AS ec_class, depth,
       count(DISTINCT seq_id) AS molecules, count(DISTINCT experiment_id) AS entries
FROM levels WHERE NOT list_contains(string_split(piece, '.')[:depth], '-') GROUP BY 1, 2"""


def monomer_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each monomer by experimental method."""
    data = Dataset(spark, data_dir)
    return molecules.count_monomers_by_method(
        data.table("bronze_entity_poly_seq"), data.table("bronze_exptl")
    )


MONOMER_COMPOSITION_SQL = """
WITH methods AS (SELECT DISTINCT experiment_id, upper(method) AS method FROM bronze_exptl WHERE method NOT NULL)
SELECT *, residues / sum(residues) OVER (PARTITION BY method) AS method_share
FROM (SELECT coalesce(method, 'UNKNOWN') AS method, upper(mon_id) AS mon_id, count(*) AS residues,
             count(DISTINCT experiment_id) AS entries
      FROM bronze_entity_poly_seq LEFT JOIN methods USING (experiment_id)
      WHERE mon_id IS NOT NULL GROUP BY 1, 2)"""

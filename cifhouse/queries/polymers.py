"""Queries that assemble polymer sequences, analyze their content and compare them across entries."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics import polymers
from cifhouse.sources.dataset import Dataset

_POSITIONS_CTE = """
positions AS (
    SELECT experiment_id, entity_id, num, upper(mon_id) AS mon_id FROM bronze_entity_poly_seq
    WHERE entity_id IS NOT NULL AND num IS NOT NULL AND mon_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id, entity_id, num ORDER BY seq_id) = 1),
chains AS (SELECT experiment_id, entity_id, list(mon_id ORDER BY num) AS chain FROM positions GROUP BY ALL),
molecules AS (
    SELECT *, id AS entity_id FROM bronze_entity
    QUALIFY row_number() OVER (PARTITION BY experiment_id, id ORDER BY seq_id) = 1)"""


def polymer_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polymer's monomer sequence."""
    data = Dataset(spark, data_dir)
    return polymers.get_sequences_with_descriptions(
        data.table("bronze_entity_poly_seq"), data.table("bronze_entity")
    )


POLYMER_SEQUENCES_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT experiment_id, entity_id, array_to_string(chain, '-') AS monomers, len(chain)::INT AS sequence_length,
       pdbx_description AS description
FROM chains LEFT JOIN molecules USING (experiment_id, entity_id)"""


def identical_polymers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences whose structure was solved in more than one entry."""
    return polymers.find_shared_sequences(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )


IDENTICAL_POLYMERS_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT array_to_string(chain, '-') AS monomers, count(*) AS polymers, count(DISTINCT experiment_id) AS entries,
       min(experiment_id) AS first_entry
FROM chains GROUP BY 1 HAVING entries > 1"""


def sequence_motif_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all glycosylation sites and histidine tags in the stored polymers."""
    return polymers.find_motifs(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )


SEQUENCE_MOTIF_SEARCH_SQL = f"""
WITH {_POSITIONS_CTE},
ahead AS (
    SELECT experiment_id, entity_id, list(mon_id) OVER next_six AS monomers, list(num) OVER next_six AS nums
    FROM positions
    WINDOW next_six AS (PARTITION BY experiment_id, entity_id ORDER BY num
                        ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING))
SELECT experiment_id, entity_id, 'sequon' AS motif, nums[1] AS start_num, nums[3] AS end_num
FROM ahead WHERE monomers[1] = 'ASN' AND monomers[2] != 'PRO' AND monomers[3] IN ('SER', 'THR')
UNION ALL
SELECT experiment_id, entity_id, 'his_tag', nums[1], nums[6]
FROM ahead WHERE monomers = ['HIS', 'HIS', 'HIS', 'HIS', 'HIS', 'HIS']"""


def frequent_monomer_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent monomer trigrams, such as those in purification tags and repeats."""
    return polymers.find_frequent_trigrams(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )


FREQUENT_MONOMER_TRIPLES_SQL = f"""
WITH {_POSITIONS_CTE},
triples AS (
    SELECT mon_id || '-' || lead(mon_id) OVER along || '-' || lead(mon_id, 2) OVER along AS triple
    FROM positions WINDOW along AS (PARTITION BY experiment_id, entity_id ORDER BY num))
SELECT triple, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_occurrences
FROM triples WHERE triple IS NOT NULL GROUP BY triple QUALIFY occurrences * 1000 >= total_occurrences"""


def polymer_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each polymer's weight, computed from its sequence and components, with the weight in its file."""
    tables = Dataset(spark, data_dir).tables(
        ["bronze_entity_poly_seq", "bronze_chem_comp", "bronze_entity"]
    )
    return polymers.check_weights(*tables.values())


POLYMER_WEIGHT_CHECK_SQL = f"""
WITH {_POSITIONS_CTE},
weights AS (
    SELECT experiment_id, upper(id) AS mon_id, min(formula_weight) AS weight FROM bronze_chem_comp GROUP BY ALL),
computed AS (
    SELECT experiment_id, entity_id, count(*)::INT AS sequence_length,
           (count(*) - count(weight))::INT AS unweighed,
           if(unweighed = 0, sum(weight) - 18.015 * (count(*) - 1), NULL) AS computed_weight
    FROM positions LEFT JOIN weights USING (experiment_id, mon_id) GROUP BY experiment_id, entity_id)
SELECT computed.*, formula_weight AS stated_weight, formula_weight / nullif(computed_weight, 0) AS weight_ratio
FROM computed LEFT JOIN molecules USING (experiment_id, entity_id)"""


def shared_polymer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entries into connected components linked by shared polymer sequences."""
    return polymers.cluster_entries_by_sequence(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )


SHARED_POLYMER_CLUSTERS_SQL = f"""
WITH RECURSIVE {_POSITIONS_CTE},
neighbours AS (
    SELECT DISTINCT a.experiment_id, b.experiment_id AS neighbour
    FROM chains a JOIN chains b USING (chain) WHERE len(chain) >= 20),
reached(experiment_id, origin) AS (
    SELECT experiment_id, experiment_id FROM chains
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (experiment_id) WHERE origin < neighbour)
SELECT experiment_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY experiment_id"""


def similar_polymers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of similar sequences, such as point mutants, fragments and tagged forms of the same protein."""
    return polymers.find_similar_sequences(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )

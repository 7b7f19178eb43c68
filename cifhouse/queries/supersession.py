"""Queries for obsolete entries and their successors."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics import supersession
from cifhouse.sources.dataset import Dataset

_LINKS_CTE = r"""
links AS (
    SELECT old_id, new_id, count(DISTINCT seq_id) AS records, min(date) AS first_ts
    FROM (SELECT seq_id, date, upper(pdb_id) AS new_id,
                 unnest(regexp_extract_all(upper(replace_pdb_id), '[^, \t-\r]+')) AS old_id
          FROM bronze_obs_spr)
    WHERE old_id != new_id GROUP BY ALL)"""


def supersession_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized, deduplicated links from each obsolete entry to its successor."""
    dataset = Dataset(spark, data_dir)
    return supersession.links(
        dataset.table("bronze_obs_spr"), dataset.table("registry")
    )


SUPERSESSION_LINKS_SQL = f"""
WITH {_LINKS_CTE}
SELECT *, old_id IN (SELECT experiment_id FROM registry) AS old_registered,
       new_id IN (SELECT experiment_id FROM registry) AS new_registered
FROM links"""


def supersession_current_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each obsolete entry to the current entries at the end of its supersession chains."""
    return supersession.resolve_current_entries(
        Dataset(spark, data_dir).table("bronze_obs_spr")
    )


SUPERSESSION_CURRENT_ENTRY_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
walks(old_id, current_id, hops) AS (
    SELECT old_id, new_id, 1 FROM links WHERE new_id NOT IN (SELECT old_id FROM links)
    UNION
    SELECT links.old_id, current_id, hops + 1 FROM walks JOIN links ON links.new_id = walks.old_id
    WHERE hops < (SELECT count(*) FROM links))
SELECT old_id, current_id, min(hops) AS hops FROM links LEFT JOIN walks USING (old_id) GROUP BY ALL"""


def supersession_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entries that are versions of the same structure (connected components of the supersession graph)."""
    return supersession.find_version_families(
        Dataset(spark, data_dir).table("bronze_obs_spr")
    )


SUPERSESSION_FAMILIES_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
sides AS (SELECT old_id AS experiment_id, new_id AS other FROM links UNION SELECT new_id, old_id FROM links),
reached(experiment_id, origin) AS (
    SELECT experiment_id, experiment_id FROM sides
    UNION
    SELECT other, origin FROM reached JOIN sides USING (experiment_id) WHERE origin < other)
SELECT experiment_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size,
       experiment_id NOT IN (SELECT old_id FROM links) AS is_current
FROM reached GROUP BY experiment_id"""

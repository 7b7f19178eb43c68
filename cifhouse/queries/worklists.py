"""Queries that read, seed and batch the worklist."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.functions import ids
from cifhouse.operators import worklist
from cifhouse.plans.worklists import seed_from_id_file
from cifhouse.queries import BATCH_SIZE
from cifhouse.queries.shared_sql import ENTRIES_CTE
from cifhouse.sources.archive import with_file_path
from cifhouse.sources.dataset import Dataset
from cifhouse.sources.id_file import read_id_file

_TRAILING_WHITESPACE_PATTERN = r"'[\t-\r\x{85}\p{Z}]+$'"


def worklist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested ids and force flags unchanged."""
    return Dataset(spark, data_dir).table("worklist")


WORKLIST_SCAN_SQL = "SELECT experiment_id, is_forced FROM worklist"


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct requested id with the normalized id that it is stored under."""
    requested_ids = (
        Dataset(spark, data_dir)
        .table("worklist")
        .selectExpr("experiment_id AS requested_id")
        .distinct()
    )
    return requested_ids.selectExpr(
        "*", f"{ids.normalize_id('requested_id')} AS experiment_id"
    )


NORMALIZE_ID_SQL = """
SELECT DISTINCT experiment_id AS requested_id, upper(experiment_id) AS experiment_id FROM worklist"""


def archive_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected archive file path for each worklist entry."""
    entries = worklist.entries(Dataset(spark, data_dir).table("worklist"))
    return with_file_path(entries.select("experiment_id"))


ARCHIVE_PATH_SQL = f"""
WITH {ENTRIES_CTE}
SELECT experiment_id, lower(experiment_id)[2:3] || '/' || lower(experiment_id) || '.cif.gz' AS file_path
FROM entries"""


def trim_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim trailing whitespace from each line of the id file."""
    lines = Dataset(spark, data_dir).table("id_lines")
    return lines.selectExpr("line_no", f"{ids.trim_id('line_text')} AS experiment_id")


TRIM_ID_SQL = f"SELECT line_no, regexp_replace(line_text, {_TRAILING_WHITESPACE_PATTERN}, '') AS experiment_id FROM id_lines"


def worklist_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id file's forced entries with the line count for each, without writing to the worklist."""
    return worklist.entries(read_id_file(spark, Dataset(spark, data_dir).id_file()))


_ID_FILE_CTE = rf"""
id_file AS (
    SELECT regexp_replace(line, {_TRAILING_WHITESPACE_PATTERN}, '') AS experiment_id, true AS is_forced
    FROM (SELECT unnest(regexp_split_to_array(line_text, '[\r\n]')) AS line FROM id_lines)
    WHERE experiment_id != '')"""

WORKLIST_FROM_TEXT_SQL = f"""
WITH {_ID_FILE_CTE}
SELECT upper(experiment_id) AS experiment_id, is_forced, count(*) AS worklist_rows FROM id_file GROUP BY 1, 2"""


def worklist_from_id_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored worklist with a forced request for each line of the id file."""
    dataset = Dataset(spark, data_dir)
    return seed_from_id_file(dataset.sandbox("worklist"), dataset.id_file())


WORKLIST_FROM_ID_FILE_SQL = f"WITH {_ID_FILE_CTE} SELECT * FROM id_file"


def batch_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `BATCH_SIZE` worklist entries, the limit for a single run."""
    return worklist.limit_entries(
        worklist.entries(Dataset(spark, data_dir).table("worklist")), BATCH_SIZE
    )


BATCH_LIMIT_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM entries ORDER BY experiment_id LIMIT {BATCH_SIZE}"


def worklist_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the worklist into ordered batches, so that size-limited runs cover every entry."""
    return worklist.assign_batches(
        worklist.entries(Dataset(spark, data_dir).table("worklist")), BATCH_SIZE
    )


WORKLIST_BATCHES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT * EXCLUDE (place), place // {BATCH_SIZE} + 1 AS batch_no, (place % {BATCH_SIZE} + 1)::INT AS batch_position
FROM (SELECT *, row_number() OVER (ORDER BY experiment_id) - 1 AS place FROM entries)"""

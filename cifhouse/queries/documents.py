"""Queries that parse, validate and profile the fetched mmCIF documents."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.functions.tags import tag_column
from cifhouse.operators import extract
from cifhouse.operators.shred import extract_tag_lengths, extract_tag_lists
from cifhouse.quality import documents
from cifhouse.queries.shared_sql import PARSED_CTE, SHREDDED_CTE
from cifhouse.sources.dataset import Dataset
from cifhouse.spec import DEFAULT_SPEC

_TAG_COLUMN_NAME_EXPR = "coalesce(array_to_string(string_split(tag, '.')[2:], '_'), '')"


def mmcif_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list of values for every tag in every well-formed document."""
    return extract_tag_lists(
        Dataset(spark, data_dir).fetches().select("fetch_id", "cif_text")
    ).drop("list_length")


MMCIF_SHRED_SQL = f"""
WITH {SHREDDED_CTE}
SELECT fetch_id, tag, coalesce(list(value ORDER BY row_no) FILTER (value IS NOT NULL), []) AS tag_values
FROM tags LEFT JOIN cells USING (fetch_id, tag) GROUP BY fetch_id, tag"""


def mmcif_syntax_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that fail to parse, each with its syntax error."""
    return documents.find_syntax_errors(Dataset(spark, data_dir).fetches())


MMCIF_SYNTAX_CHECK_SQL = f"""
WITH {SHREDDED_CTE} SELECT fetch_id, experiment_id, fault FROM faults JOIN versions USING (fetch_id)"""


def tag_to_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tag in the documents to the column name it would have in a spec."""
    tags = (
        extract_tag_lengths(Dataset(spark, data_dir).fetches().select("cif_text"))
        .select("tag")
        .distinct()
    )
    return tags.selectExpr("tag", f"{tag_column('tag')} AS column_name")


TAG_TO_COLUMN_SQL = f"WITH {SHREDDED_CTE} SELECT DISTINCT tag, {_TAG_COLUMN_NAME_EXPR} AS column_name FROM tags"


def tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tag in the documents with its usage statistics, as a reference for writing specs."""
    return documents.summarize_tag_usage(
        Dataset(spark, data_dir).fetches(), DEFAULT_SPEC
    )


TAG_CATALOG_SQL = f"""
WITH {PARSED_CTE}
SELECT tag, split_part(tag, '.', 1)[2:] AS category, {_TAG_COLUMN_NAME_EXPR} AS column_name,
       tag IN (SELECT tag FROM spec) AS in_spec, count(*) AS fetches, count(DISTINCT experiment_id) AS entries,
       sum(list_length)::BIGINT AS value_count, max(list_length) AS longest_list
FROM lists JOIN versions USING (fetch_id) GROUP BY tag"""


def tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's cardinality, to distinguish categorical codes from free text and measurements."""
    return documents.estimate_tag_cardinalities(Dataset(spark, data_dir).fetches())


def ragged_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose value lists for a table differ in length and so cannot be zipped into rows."""
    return documents.ragged_tables(Dataset(spark, data_dir).fetches(), DEFAULT_SPEC)


RAGGED_CHECK_SQL = f"""
WITH {PARSED_CTE}
SELECT fetch_id, table_name, experiment_id, min_length, max_length, list(tag ORDER BY tag) AS short_tags
FROM lists JOIN spec USING (tag) JOIN extents USING (fetch_id, table_name) JOIN versions USING (fetch_id)
WHERE list_length < max_length GROUP BY ALL"""


def strict_cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that fail to cast, which a strict load rejects and a lenient load converts to null."""
    valid_fetches = extract.parse(
        Dataset(spark, data_dir).fetches(), DEFAULT_SPEC
    ).filter(extract.IS_VALID)
    return extract.find_cast_failures(valid_fetches, DEFAULT_SPEC, "fetch_id")


STRICT_CAST_CHECK_SQL = f"""
WITH {PARSED_CTE}
SELECT fetch_id, table_name, column_name, row_no, value AS raw_value
FROM spec_cells JOIN verdicts USING (fetch_id)
WHERE verdict = 'sound' AND NOT is_filled AND value NOT IN ('?', '.')"""


def null_origin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each bronze column's nulls into the four causes that are indistinguishable once stored."""
    return documents.summarize_null_causes(
        Dataset(spark, data_dir).fetches(), DEFAULT_SPEC
    )


NULL_ORIGIN_PROFILE_SQL = f"""
WITH {PARSED_CTE},
sizes AS (
    SELECT table_name, sum(max_length)::BIGINT AS table_rows
    FROM extents SEMI JOIN winners USING (fetch_id) GROUP BY table_name),
given AS (SELECT tag, value, is_filled FROM spec_cells SEMI JOIN winners USING (fetch_id))
SELECT table_name, column_name, coalesce(table_rows, 0) AS row_count,
       coalesce(table_rows, 0) - count(value) AS absent_count,
       count(*) FILTER (value = '?') AS unknown_count, count(*) FILTER (value = '.') AS inapplicable_count,
       count(*) FILTER (NOT is_filled AND value NOT IN ('?', '.')) AS failed_count,
       count(*) FILTER (is_filled) AS filled_count
FROM spec LEFT JOIN sizes USING (table_name) LEFT JOIN given USING (tag)
GROUP BY table_name, column_name, table_rows"""


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze table changes in each revision of an entry, including revisions that change no rows."""
    return documents.diff_revisions(Dataset(spark, data_dir).fetches(), DEFAULT_SPEC)


_ROW_DIFF_BY_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT revision, '{table.name}' AS table_name, sum(sign) AS surplus
        FROM sides JOIN typed_{table.name} USING (fetch_id)
        GROUP BY revision, {", ".join(column.name for column in table.columns)} HAVING surplus != 0"""
    for table in DEFAULT_SPEC
)

REVISION_DIFF_SQL = f"""
WITH {PARSED_CTE},
revisions AS (
    SELECT fetch_id, lag(fetch_id) OVER history AS previous_fetch_id, experiment_id
    FROM verdicts WHERE verdict = 'sound'
    WINDOW history AS (PARTITION BY experiment_id ORDER BY fetched_ts, fetch_id)
    QUALIFY hash_sum != lag(hash_sum) OVER history),
sides AS (
    SELECT fetch_id AS revision, fetch_id, 1 AS sign FROM revisions
    UNION ALL SELECT fetch_id, previous_fetch_id, -1 FROM revisions),
differences AS ({_ROW_DIFF_BY_TABLE_SQL})
SELECT fetch_id, previous_fetch_id, experiment_id,
       sum(greatest(surplus, 0))::BIGINT AS rows_added, sum(greatest(-surplus, 0))::BIGINT AS rows_removed,
       list_sort(list_distinct(list(table_name))) AS changed_tables
FROM revisions LEFT JOIN differences ON revision = fetch_id GROUP BY fetch_id, previous_fetch_id, experiment_id"""

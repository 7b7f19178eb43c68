"""Change detection: find the listed entries that need loading because they are new, changed or forced."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import prefilter_by_key_hash
from cifhouse.operators.registry import with_match_counts, get_registry_rows

IS_RELOADED = "status IN ('new', 'changed', 'forced')"
IS_REJECTED = (
    "status IN ('null_id', 'missing', 'unreadable', 'failed', 'malformed', 'ragged')"
)


def change_status(hash_match_expr: str) -> str:
    """Return SQL for an entry's load status before parsing, given a predicate for whether its hash is registered."""
    return f"""CASE WHEN experiment_id IS NULL THEN 'null_id'
                    WHEN file_state != 'ok' THEN file_state
                    WHEN NOT is_registered THEN 'new'
                    WHEN NOT ({hash_match_expr}) THEN 'changed'
                    WHEN is_forced THEN 'forced'
                    ELSE 'skipped' END"""


def detect_changes(hashed_entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `status` to entries that have `is_forced`, `file_state` and `hash_sum`."""
    registered_ids = aggregate(
        registry, ["experiment_id"], "count(*) > 0 AS is_registered"
    )
    return (
        with_match_counts(hashed_entries, registry)
        .join(registered_ids, "experiment_id", "left")
        .fillna({"is_registered": False})
        .selectExpr(
            "* EXCEPT (match_count, is_registered)",
            f"{change_status('match_count > 0')} AS status",
        )
    )


def with_registered_hashes(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the distinct registered hashes (normally one) for each request's id, so tasks can skip unchanged files."""
    hashes = aggregate(
        get_registry_rows(registry, requests),
        ["experiment_id"],
        "collect_set(hash_sum) AS registered_hashes",
    )
    return requests.join(hashes, "experiment_id", "left").selectExpr(
        "*",
        "registered_hashes IS NOT NULL AS is_registered",
        "if(is_forced, NULL, registered_hashes) AS skipped_hashes",
    )


def parse_unskipped_requests(
    hashed_requests: DataFrame,
    contents: DataFrame,
    join_key: str,
    parser: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the parser's columns to hashed requests, with nulls for requests that are skipped or have no text.

    The table of files or texts is parsed in the scan stage, and only the extracted values are joined.
    """
    to_parse = hashed_requests.filter(
        "file_state = 'ok' AND array_contains(skipped_hashes, hash_sum) IS NOT TRUE"
    )
    parsed = parser(prefilter_by_key_hash(contents, to_parse, join_key)).drop(
        *set(hashed_requests.columns) - {join_key}
    )
    return hashed_requests.drop("skipped_hashes").join(
        parsed.join(to_parse, join_key, "left_semi"), join_key, "left"
    )

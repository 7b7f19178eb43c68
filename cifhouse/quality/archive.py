"""Archive-wide profiling and drift detection over a DataFrame with one row per file."""

from pyspark.sql import DataFrame

from cifhouse.functions.ids import entry_of_path, is_archive_file
from cifhouse.operators.files import describe_files
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.registry import with_match_counts


def summarize_folders(files_df: DataFrame) -> DataFrame:
    """Return file and byte totals per folder, with counts of stray (non-archive), unreadable and readable files."""
    annotated_df = files_df.selectExpr(
        "folder",
        "modified_ts",
        "length(file_bytes) AS stored_bytes",
        f"NOT {is_archive_file('file_path')} AS is_stray",
        "if(is_stray, NULL, file_bytes) AS file_bytes",
    )
    return aggregate(
        describe_files(annotated_df),
        ["folder"],
        "count(*) AS file_count",
        "sum(stored_bytes) AS stored_bytes",
        "max(modified_ts) AS newest_ts",
        "count_if(is_stray) AS stray_files",
        "count_if(file_state = 'unreadable') AS unreadable_files",
        "count_if(file_state = 'ok') AS readable_files",
        "coalesce(sum(text_bytes), 0) AS text_bytes",
    )


def drift(files_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compare the archive with the registry and return withdrawn, unreadable, unregistered or changed entries.

    Files are hashed in the tasks that read them, so only ids and hashes are shuffled.
    """
    entry_files_df = files_df.selectExpr(
        f"{entry_of_path('file_path')} AS experiment_id", "file_bytes"
    )
    hashed_df = describe_files(entry_files_df.filter("experiment_id IS NOT NULL"))
    last_loads_df = aggregate(
        registry_df, ["experiment_id"], "max(run_ts) AS last_run_ts"
    )
    return (
        with_match_counts(hashed_df, registry_df)
        .join(last_loads_df, "experiment_id", "full")
        .selectExpr(
            "experiment_id",
            """CASE WHEN file_state IS NULL THEN 'withdrawn'
                    WHEN file_state != 'ok' THEN file_state
                    WHEN last_run_ts IS NULL THEN 'unregistered'
                    WHEN match_count = 0 THEN 'changed' END AS drift""",
            "hash_sum",
            "last_run_ts",
        )
        .filter("drift IS NOT NULL")
    )

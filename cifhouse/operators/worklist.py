"""Deduplicate, limit and batch the entries requested in a worklist."""

from pyspark.sql import DataFrame

from cifhouse.functions.ids import normalize_id
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.ordering import number_rows


def requests(worklist_df: DataFrame) -> DataFrame:
    """Deduplicate the worklist by normalized id, returning `is_forced` and `worklist_rows` for each.

    Null ids are grouped into one row. An entry is forced if any of its rows has a true or null flag, so it
    can be skipped only when every flag is explicitly false.
    """
    return aggregate(
        worklist_df,
        [f"{normalize_id('experiment_id')} AS experiment_id"],
        "bool_or(coalesce(is_forced, true)) AS is_forced",
        "count(*) AS worklist_rows",
    )


def entries(worklist_df: DataFrame) -> DataFrame:
    """Like `requests`, but exclude null ids."""
    return requests(worklist_df.filter("experiment_id IS NOT NULL"))


def limit_entries(entries_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` entries ordered by id, so a limited run is deterministic."""
    return entries_df.orderBy("experiment_id").limit(limit)


def assign_batches(entries_df: DataFrame, batch_size: int) -> DataFrame:
    """Split entries into batches of `batch_size` in id order, adding 1-based `batch_no` and `batch_position`."""
    return number_rows(entries_df, ["experiment_id"], "position").selectExpr(
        "* EXCEPT (position)",
        f"(position - 1) DIV {batch_size} + 1 AS batch_no",
        f"int((position - 1) % {batch_size} + 1) AS batch_position",
    )

"""Helpers that read back warehouse state so that write queries can report their results."""

from pyspark.sql import DataFrame

from cifhouse.analytics.entries import with_row_counts
from cifhouse.operators.registry import get_latest_loads
from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import REGISTRY

COUNT_COLUMNS = {
    "bronze_entity": "entity_rows",
    "bronze_obs_spr": "obs_spr_rows",
    "bronze_entity_poly_seq": "poly_seq_rows",
    "bronze_chem_comp": "chem_comp_rows",
    "bronze_exptl": "exptl_rows",
}


def with_table_row_counts(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each entry's row count for each standard bronze table."""
    return with_row_counts(entries, _read_tables_by_count_column(warehouse)).drop(
        "total_rows"
    )


def with_total_row_count(
    entries: DataFrame, warehouse: Warehouse, how: str = "left"
) -> DataFrame:
    """Add each entry's total row count across the standard bronze tables."""
    return with_row_counts(entries, _read_tables_by_count_column(warehouse), how).drop(
        *COUNT_COLUMNS.values()
    )


def with_latest_load(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `run_ts` and `hash_sum` from each entry's latest registry row."""
    return entries.join(
        get_latest_loads(warehouse.read(REGISTRY)), "experiment_id", "left"
    )


def with_old_seq_id(df: DataFrame, last_seq_id: int) -> DataFrame:
    """Replace a bronze table's `seq_id` with `old_seq_id`, which is null for rows inserted after `last_seq_id`."""
    old_seq_id_expr = f"if(seq_id <= {last_seq_id}L, seq_id, NULL) AS old_seq_id"
    return df.selectExpr(
        "experiment_id", old_seq_id_expr, "* EXCEPT (seq_id, experiment_id)"
    )


def _read_tables_by_count_column(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        COUNT_COLUMNS[name]: df
        for name, df in warehouse.read_all(COUNT_COLUMNS).items()
    }

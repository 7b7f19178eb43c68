"""Per-entry summaries across multiple tables.

Each table is aggregated to one row per entry before joining, so large entries do not skew the joins.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import literal
from cifhouse.operators.grouping import aggregate, union_tables


def count_rows_per_entry(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per entry, returning one column per key in `tables` plus `total_rows`."""
    return aggregate(
        union_tables(tables, "experiment_id"),
        ["experiment_id"],
        *(f"count_if(table_name = {literal(name)}) AS {name}" for name in tables),
        "count(*) AS total_rows",
    )


def with_row_counts(
    entries: DataFrame, tables: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join distinct entries to the result of `count_rows_per_entry`, filling missing counts with 0."""
    return entries.join(count_rows_per_entry(tables), "experiment_id", how).fillna(
        0, [*tables, "total_rows"]
    )


def summarize_entries(
    registry: DataFrame, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one summary row per registered entry: methods, molecule counts, weight, size and last replacement."""
    agg_exprs_by_table = {
        "bronze_exptl": ["sort_array(collect_set(upper(method))) AS methods"],
        "bronze_entity": [
            "count_if(type = 'polymer') AS polymers",
            "count_if(type = 'non-polymer') AS ligands",
            "sum(formula_weight * pdbx_number_of_molecules) AS total_weight",
        ],
        "bronze_entity_poly_seq": ["count(*) AS residues"],
        "bronze_chem_comp": ["count(DISTINCT id) AS components"],
        "bronze_obs_spr": ["max(date) AS last_replacement_ts"],
    }
    summary = aggregate(registry, ["experiment_id"], "max(run_ts) AS last_run_ts")
    for name, agg_exprs in agg_exprs_by_table.items():
        summary = summary.join(
            aggregate(bronze[name], ["experiment_id"], *agg_exprs),
            "experiment_id",
            "left",
        )
    return summary.selectExpr(
        "experiment_id",
        "last_run_ts",
        "coalesce(methods, array()) AS methods",
        "coalesce(polymers, 0) AS polymers",
        "coalesce(ligands, 0) AS ligands",
        "total_weight",
        "coalesce(residues, 0) AS residues",
        "coalesce(components, 0) AS components",
        "last_replacement_ts",
    )

"""Profile and export warehouse tables after a run."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifhouse.functions.quoting import identifier, literal
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import union_all
from cifhouse.runtime.concurrency import run_concurrently
from cifhouse.warehouse import Warehouse

# Secondary sort keys reduce skew by spreading a frequent load timestamp or component id across tasks.
LISTING_ORDER = {
    "registry": ["-unix_micros(run_ts)", "experiment_id", "hash_sum"],
    "bronze_chem_comp": ["id", "experiment_id", "seq_id"],
}


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every table, with its position, type, nullability, and row and non-null counts."""
    profile_dfs = []
    for name, table in warehouse.tables().items():
        column_structs = ", ".join(
            f"""struct({position} AS column_no, {literal(field.name)} AS column_name,
                       {literal(field.dataType.simpleString())} AS column_type,
                       {not field.nullable} AS is_required,
                       count(*) AS row_count, count({identifier(field.name)}) AS filled_rows)"""
            for position, field in enumerate(table.schema.fields, 1)
        )
        stats_df = warehouse.read(name).selectExpr(
            f"array({column_structs}) AS columns"
        )
        profile_dfs.append(
            stats_df.selectExpr(f"{literal(name)} AS table_name", "inline(columns)")
        )
    return union_all(profile_dfs)


def export(
    warehouse: Warehouse, table_names: Iterable[str], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table in full to `<output_dir>/<name>.parquet`, which must not exist, and read it back."""
    spark = warehouse.spark
    tables = warehouse.read_all(table_names)
    for name in tables.keys() & LISTING_ORDER.keys():
        tables[name] = tables[name].orderBy(*map(F.expr, LISTING_ORDER[name]))
    paths = {name: f"{output_dir}/{name}.parquet" for name in tables}
    run_concurrently(
        spark, *(partial(df.write.parquet, paths[name]) for name, df in tables.items())
    )
    return {
        name: spark.read.schema(df.schema).parquet(paths[name])
        for name, df in tables.items()
    }


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's column, row, entry and null counts, and the row count of its largest entry."""
    summary_dfs = []
    for name, df in tables.items():
        columns = df.columns
        null_count_expr = " + ".join(
            f"int({identifier(column)} IS NULL)" for column in columns
        )
        group_key = (
            "experiment_id"
            if "experiment_id" in columns
            else "string(NULL) AS experiment_id"
        )
        entry_stats_df = aggregate(
            df,
            [group_key],
            "count(*) AS entry_rows",
            f"sum({null_count_expr}) AS nulls",
        )
        summary_dfs.append(
            entry_stats_df.selectExpr(
                f"{literal(name)} AS table_name",
                f"{len(columns)} AS column_count",
                "coalesce(sum(entry_rows), 0) AS row_count",
                "count(experiment_id) AS entries",
                "coalesce(max(entry_rows) FILTER (WHERE experiment_id IS NOT NULL), 0) AS largest_entry_rows",
                "coalesce(sum(nulls), 0) AS null_cells",
            )
        )
    return union_all(summary_dfs)

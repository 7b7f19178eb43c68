"""Consistency checks across the stored tables, the registry and the source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import identifier
from cifhouse.operators import extract
from cifhouse.operators.differences import diff_rows
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import union_all
from cifhouse.operators.registry import filter_registered_versions
from cifhouse.runtime.scratch import materialize
from cifhouse.sources.archive import Archive
from cifhouse.spec import Spec

Tables = Mapping[str, DataFrame]


def audit(registry: DataFrame, change_log: DataFrame, bronze: Tables) -> DataFrame:
    """Report inconsistencies from interrupted or duplicate runs as `experiment_id`, `finding` and `row_count`."""
    load_counts = aggregate(
        registry.selectExpr("*", "true AS in_registry").unionByName(
            change_log.selectExpr("*", "false AS in_registry")
        ),
        ["experiment_id", "run_ts", "hash_sum"],
        "count_if(in_registry) AS registered",
        "if(bool_or(in_registry), 0, count(*)) AS unmerged",
    )
    partial_counts = [
        load_counts.selectExpr(
            "experiment_id",
            "registered",
            "unmerged",
            "0 AS stored",
            "0 AS molecules",
            "0 AS surplus",
        )
    ]
    for name, df in bronze.items():
        contents = df.selectExpr(
            "experiment_id", "struct(* EXCEPT (seq_id)) AS content"
        )
        partial_counts.append(
            aggregate(
                contents, ["experiment_id", "content"], "count(*) AS stored"
            ).selectExpr(
                "experiment_id",
                "0 AS registered",
                "0 AS unmerged",
                "stored",
                f"{'stored' if name == 'bronze_entity' else 0} AS molecules",
                "stored - 1 AS surplus",
            )
        )
    count_columns = ("registered", "unmerged", "stored", "molecules", "surplus")
    totals = aggregate(
        union_all(partial_counts),
        ["experiment_id"],
        *(f"sum({c}) AS {c}" for c in count_columns),
    )
    findings = totals.selectExpr(
        "experiment_id",
        """stack(5,
            'registered_twice', registered > 1, registered,
            'unmerged', unmerged > 0, unmerged,
            'unregistered_rows', stored > 0 AND registered = 0, stored,
            'no_molecules', registered > 0 AND molecules = 0, 0L,
            'repeated_rows', surplus > 0, surplus) AS (finding, holds, row_count)""",
    )
    return findings.filter("holds").drop("holds")


def reconcile(
    archive: Archive, registry: DataFrame, bronze: Tables, spec: Spec
) -> DataFrame:
    """Find entries that a refresh would skip even though their stored rows differ from the source file.

    Returns `missing_rows` and `extra_rows` per entry and table, comparing only the columns present on both sides.
    """
    files = archive.opened(
        registry.select("experiment_id").distinct(),
        lambda df: extract.parse_files(df, spec),
    )
    parsed = materialize(files.filter(extract.IS_VALID), "reconcile")

    signed_rows = {}
    for table in spec:
        name, source_rows = table.name, extract.extract_typed_rows(
            parsed, table, "experiment_id"
        )
        common_columns = [
            identifier(column)
            for column in sorted({*source_rows.columns} & {*bronze[name].columns})
        ]
        stored_rows = bronze[name].selectExpr(*common_columns, "-1 AS row_sign")
        signed_rows[name] = source_rows.selectExpr(
            *common_columns, "1 AS row_sign"
        ).unionByName(stored_rows)
    differences = diff_rows(signed_rows, ["experiment_id"]).withColumnsRenamed(
        {"rows_added": "missing_rows", "rows_removed": "extra_rows"}
    )
    up_to_date = filter_registered_versions(
        parsed.select("experiment_id", "hash_sum"), registry
    )
    return differences.join(up_to_date, "experiment_id", "left_semi")


def find_dangling_references(bronze: Tables) -> DataFrame:
    """Report referential integrity violations within each entry as `check_name`, `bad_value` and `row_count`.

    Each table is scanned once to emit the keys it references and the keys it defines. A single aggregation then
    replaces all the anti-joins, and partial aggregation reduces very large entries before the shuffle.
    """
    stack_args_by_table = {
        "bronze_entity_poly_seq": """3, 'unknown_entity', entity_id, true,
                                        'unknown_component', mon_id, true,
                                        'polymer_without_sequence', entity_id, false""",
        "bronze_entity": """2, 'unknown_entity', id, false,
                               'polymer_without_sequence', if(type = 'polymer', id, NULL), true""",
        "bronze_chem_comp": "1, 'unknown_component', id, false",
        "bronze_exptl": "1, 'foreign_entry_id', nullif(entry_id, experiment_id), true",
    }
    key_values = union_all(
        bronze[name].selectExpr(
            "experiment_id", f"stack({stack_args}) AS (check_name, bad_value, is_use)"
        )
        for name, stack_args in stack_args_by_table.items()
    )
    key_usage = aggregate(
        key_values.filter("bad_value IS NOT NULL"),
        ["experiment_id", "check_name", "bad_value"],
        "count(*) AS row_count",
        "bool_and(is_use) AS is_undefined",
    )
    return key_usage.filter("is_undefined").drop("is_undefined")


def find_numbering_errors(poly_seq: DataFrame) -> DataFrame:
    """Find polymers that do not start at 1, or have gaps, unnumbered rows or undeclared alternative monomers."""
    positions = aggregate(
        poly_seq.filter("entity_id IS NOT NULL"),
        ["experiment_id", "entity_id", "num"],
        "count(*) AS copies",
        "min(mon_id) != max(mon_id) AND NOT bool_or(hetero <=> 'y') AS is_undeclared",
    )
    polymers = aggregate(
        positions,
        ["experiment_id", "entity_id"],
        "min(num) AS first_num",
        "max(num) AS last_num",
        "coalesce(bigint(max(num)) - min(num) + 1 - count(num), 0) AS missing_positions",
        "sum(if(num IS NULL, copies, 0)) AS unnumbered_rows",
        "count_if(num IS NOT NULL AND is_undeclared) AS undeclared_positions",
    )
    return polymers.filter(
        "NOT first_num <=> 1 OR missing_positions + unnumbered_rows + undeclared_positions > 0"
    )

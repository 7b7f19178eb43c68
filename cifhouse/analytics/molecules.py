"""Chemical components, enzyme classes and monomer usage across all entries."""

from pyspark.sql import DataFrame

from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join

_EC_NUMBER_PATTERN = r"\A(?:[0-9]+|-)(?:\.(?:[0-9]+|-)){3}\z"


def consolidate_components(chem_comp: DataFrame) -> DataFrame:
    """Return one row per component code with each attribute's most common value across entries, plus variant counts."""
    unpivoted = chem_comp.filter("id IS NOT NULL").selectExpr(
        "id",
        "experiment_id",
        """stack(5, 'listed', '', NULL, 'name', name, NULL, 'formula', formula, NULL, 'type', type, NULL,
                    'weight', NULL, formula_weight) AS (attribute, text, number)""",
    )
    value_counts = aggregate(
        unpivoted.filter("text IS NOT NULL OR number IS NOT NULL"),
        ["id", "attribute", "text", "number"],
        "count(DISTINCT experiment_id) AS votes",
    )

    def mode_expr(attribute: str, value_col: str) -> str:
        return f"min_by({value_col}, struct(-votes, {value_col})) FILTER (WHERE attribute = '{attribute}')"

    return aggregate(
        value_counts,
        ["id"],
        "max(votes) FILTER (WHERE attribute = 'listed') AS entries",
        *(
            f"{mode_expr(attribute, 'text')} AS {attribute}"
            for attribute in ("name", "formula", "type")
        ),
        f"{mode_expr('weight', 'number')} AS formula_weight",
        "count_if(attribute = 'name') AS name_variants",
        "count_if(attribute = 'weight') AS weight_variants",
    )


def count_by_enzyme_class(entity: DataFrame) -> DataFrame:
    """Count molecules and entries at each level of the EC hierarchy: `3.4.-.-` rolls up to `3` and `3.4`."""
    ec_numbers = f"filter(transform(split(pdbx_ec, ','), piece -> trim(piece)), n -> n RLIKE r'{_EC_NUMBER_PATTERN}')"
    ec_prefixes = f"flatten(transform({ec_numbers}, n -> transform(sequence(1, 4), d -> substring_index(n, '.', d))))"
    ec_classes = (
        f"filter(array_distinct({ec_prefixes}), level -> NOT contains(level, '-'))"
    )
    return aggregate(
        entity.filter("pdbx_ec IS NOT NULL").selectExpr(
            "experiment_id", f"explode({ec_classes}) AS ec_class"
        ),
        ["ec_class"],
        "array_size(split(ec_class, '[.]')) AS depth",
        "count(*) AS molecules",
        "count(DISTINCT experiment_id) AS entries",
    )


def get_entry_methods(exptl: DataFrame) -> DataFrame:
    """Return each entry's distinct experimental methods in upper case."""
    return (
        exptl.filter("method IS NOT NULL")
        .selectExpr("experiment_id", "upper(method) AS method")
        .distinct()
    )


def count_monomers_by_method(poly_seq: DataFrame, exptl: DataFrame) -> DataFrame:
    """Return each monomer's count per experimental method and its fraction of that method's rows."""
    entry_counts = aggregate(
        poly_seq.filter("mon_id IS NOT NULL"),
        ["experiment_id", "upper(mon_id) AS mon_id"],
        "count(*) AS residues",
    )
    totals = aggregate(
        skew_join(entry_counts, get_entry_methods(exptl), ["experiment_id"]),
        ["coalesce(method, 'UNKNOWN') AS method", "mon_id"],
        "sum(residues) AS residues",
        "count(*) AS entries",
    )
    return totals.selectExpr(
        "*", "residues / sum(residues) OVER (PARTITION BY method) AS method_share"
    )

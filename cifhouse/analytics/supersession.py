"""Entry supersession lineage, derived from `bronze_obs_spr`."""

from pyspark.sql import DataFrame

from cifhouse.functions.ids import normalize_id
from cifhouse.operators.graph import connected_components, find_reachable_sinks
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join


def get_supersession_edges(obs_spr: DataFrame) -> DataFrame:
    """Return one (`old_id`, `new_id`, `date`) edge per record and replaced id, excluding self-loops."""
    old_ids = rf"array_distinct(split({normalize_id('replace_pdb_id')}, r'[,\s]+'))"
    edges = obs_spr.selectExpr(
        f"explode({old_ids}) AS old_id", f"{normalize_id('pdb_id')} AS new_id", "date"
    )
    return edges.filter("old_id != '' AND old_id != new_id")


def links(obs_spr: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each distinct edge with its record count, earliest date and whether each endpoint is registered."""
    agg_exprs = ["count(*) AS records", "min(date) AS first_ts"]
    edges = aggregate(get_supersession_edges(obs_spr), ["old_id", "new_id"], *agg_exprs)
    registered_ids = registry.select("experiment_id").distinct()
    for endpoint in ("old", "new"):
        flags = registered_ids.selectExpr(
            f"experiment_id AS {endpoint}_id", f"true AS {endpoint}_registered"
        )
        edges = skew_join(edges, flags, [f"{endpoint}_id"])
    return edges.selectExpr("old_id", "new_id", "* EXCEPT (old_id, new_id)").fillna(
        False
    )


def resolve_current_entries(obs_spr: DataFrame) -> DataFrame:
    """Resolve each superseded id to its current entries, with the number of hops to each."""
    sinks = find_reachable_sinks(
        get_supersession_edges(obs_spr).select("old_id", "new_id")
    )
    return sinks.selectExpr("source AS old_id", "target AS current_id", "hops")


def find_version_families(obs_spr: DataFrame) -> DataFrame:
    """Group ids that are versions of one structure, connected by any chain of replacements, merges and splits."""
    edges = get_supersession_edges(obs_spr).select("old_id", "new_id")
    replaced = edges.selectExpr("old_id AS node", "true AS is_replaced").distinct()
    return (
        connected_components(edges)
        .join(replaced, "node", "left")
        .selectExpr(
            "node AS experiment_id",
            "component AS family_id",
            "component_size AS family_size",
            "is_replaced IS NULL AS is_current",
        )
    )

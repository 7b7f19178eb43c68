"""Load bronze tables from parsed documents, bypassing the registry."""

from pyspark.sql import DataFrame

from cifhouse.functions.ids import normalize_id
from cifhouse.operators import extract
from cifhouse.plans.deploy import evolve_schema
from cifhouse.runtime.scratch import Scratch
from cifhouse.spec import DEFAULT_SPEC, Spec
from cifhouse.warehouse import Warehouse


def table_rows(parsed_df: DataFrame, spec: Spec) -> dict[str, DataFrame]:
    """Build the rows for each table in the spec, using the requested id rather than an id found in the document."""
    return {
        table.name: extract.extract_typed_rows(parsed_df, table, "experiment_id")
        for table in spec
    }


def fill_from_fetches(
    warehouse: Warehouse, fetches_df: DataFrame, spec: Spec = DEFAULT_SPEC
) -> None:
    """Reload each fetched entry from its latest valid document, e.g. to repair data or test a new spec."""
    evolve_schema(warehouse, spec)
    documents_df = fetches_df.selectExpr(
        f"{normalize_id('experiment_id')} AS experiment_id",
        *extract.FETCH_ORDER,
        "cif_text",
    )
    with Scratch(warehouse.spark, "fill") as scratch:
        latest_valid_df = scratch.store(
            extract.get_latest_valid_fetches(extract.parse(documents_df, spec))
        )
        warehouse.replace(latest_valid_df, table_rows(latest_valid_df, spec))

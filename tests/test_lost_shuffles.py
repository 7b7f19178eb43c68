from collections import Counter
from datetime import UTC, datetime

from cifhouse.plans.refresh import RefreshOptions, refresh
from cifhouse.sources.dataset import Dataset
from cifhouse.spec import DEFAULT_SPEC
from cifhouse.warehouse import Warehouse
from tests.support.failures import losing_shuffles

OPTIONS = RefreshOptions(run_ts=datetime(2024, 2, 1, tzinfo=UTC))


def build_refreshed_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = dataset.sandbox("registry", *DEFAULT_SPEC.names)
    refresh(warehouse, dataset.table("worklist"), dataset.archive(), OPTIONS)
    return warehouse


def collect_rows_without_ids(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        name: Counter(warehouse.read(name).drop("seq_id").collect())
        for name in warehouse.tables()
    }


def test_refresh_writes_same_rows_with_unique_ids_after_shuffle_loss(spark, datasets):
    dataset = Dataset(spark, datasets["small"])
    with losing_shuffles(spark) as retries:
        warehouse = build_refreshed_warehouse(dataset)
    assert retries and collect_rows_without_ids(warehouse) == collect_rows_without_ids(
        build_refreshed_warehouse(dataset)
    )
    for df in warehouse.read_all(DEFAULT_SPEC.names).values():
        seq_ids = [row.seq_id for row in df.collect()]
        assert (
            len(set(seq_ids)) == len(seq_ids) and max(seq_ids) <= warehouse.last_seq_id
        )

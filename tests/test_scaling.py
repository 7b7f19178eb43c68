"""Test execution plan properties that only matter on a large cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cifhouse.operators.joins import skew_join
from cifhouse.plans.refresh import RefreshOptions, refresh, refresh_from_fetches
from cifhouse.queries.index import all_queries
from cifhouse.runtime.scratch import Scratch, get_checkpoint_dir
from cifhouse.sources.dataset import SCHEMAS, Dataset
from cifhouse.spec import DEFAULT_SPEC
from cifhouse.warehouse import Warehouse
from tests.support.plans import count_jobs, get_exchange_columns, get_executed_plan
from tests.support.samples import gzip_text

# Lower the thresholds so that a few megabytes of data trigger terabyte-scale behaviour.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one entry accounts for a third of the rows."""
    entry_expr = "if(id % 3 = 0, 'HOT', hex(id % 5000)) AS experiment_id"
    return spark.range(150_000, numPartitions=12).selectExpr(entry_expr, "id AS size")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(settings, skewed, how):
    settings(LARGE_SCALE_CONF)
    joined_df = skew_join(
        skewed, skewed.groupBy("experiment_id").count(), ["experiment_id"], how
    )
    totals_df = joined_df.groupBy("experiment_id").sum()
    assert sum(row["sum(size)"] for row in totals_df.collect()) == sum(range(150_000))
    assert "skew=true" in get_executed_plan(totals_df)


def test_refresh_splits_large_entry_across_tasks_and_preserves_source_order(
    spark, settings, warehouse
):
    settings(LARGE_SCALE_CONF)
    text = "data_big loop_ _entity_poly_seq.num " + " ".join(map(str, range(50_000)))
    archive_df = spark.createDataFrame(
        [("bi/1big.cif.gz", gzip_text(text))], "file_path string, file_bytes binary"
    )
    refresh(
        warehouse,
        spark.createDataFrame([("1big", False)], SCHEMAS["worklist"]),
        archive_df,
    )
    stored_df = warehouse.read("bronze_entity_poly_seq")
    assert (
        max(
            row["count"]
            for row in stored_df.groupBy(F.input_file_name()).count().collect()
        )
        < 25_000
    )
    rows = stored_df.orderBy("seq_id").collect()
    assert [row.num for row in rows] == list(range(50_000)) and len(
        {row.seq_id for row in rows}
    ) == 50_000


def test_refresh_does_not_shuffle_file_bytes_or_text(
    spark, settings, datasets, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    dataset = Dataset(spark, datasets["small"])
    shuffled_cols = set()
    store = Scratch.store
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda self, df: shuffled_cols.update(get_exchange_columns(df))
        or store(self, df),
    )
    warehouse = dataset.sandbox("registry")
    refresh(warehouse, dataset.table("worklist"), dataset.archive())
    refresh_from_fetches(warehouse, dataset.fetches())
    assert "hash_sum" in shuffled_cols and not shuffled_cols & {
        "file_bytes",
        "cif_text",
    }


def test_refresh_job_count_does_not_grow_with_entries_when_broadcast_is_disabled(
    spark, settings, datasets
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_refresh_jobs(dataset: Dataset) -> int:
        warehouse = dataset.sandbox("registry", *DEFAULT_SPEC.names)
        return count_jobs(
            spark,
            lambda: refresh(warehouse, dataset.table("worklist"), dataset.archive()),
        )

    assert count_refresh_jobs(Dataset(spark, datasets["medium"])) <= count_refresh_jobs(
        Dataset(spark, datasets["small"])
    )


def test_small_refresh_rewrites_only_affected_buckets(spark, datasets, tmp_path):
    dataset = Dataset(spark, datasets["small"])
    warehouse = Warehouse(spark, str(tmp_path), buckets=8)
    warehouse.adopt(dataset.tables(["registry", "bronze_entity"]))
    files_before = set(tmp_path.glob("*/entry_bucket=*/*.parquet"))
    forced_df = dataset.table("worklist").selectExpr(
        "experiment_id", "true AS is_forced"
    )
    refresh(
        warehouse,
        forced_df,
        dataset.archive(),
        RefreshOptions(limit=2, tables=("bronze_entity",)),
    )
    assert (
        len(files_before) > 12
        and 0 < len(files_before - set(tmp_path.rglob("*.parquet"))) <= 4
    )


@pytest.mark.parametrize(
    "query", ["mmcif_shred", "tag_catalog", "strict_cast_check", "null_origin_profile"]
)
def test_each_document_is_parsed_once(spark, datasets, query):
    df = all_queries()[query](spark, datasets["small"])
    df.collect()
    assert get_executed_plan(df).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "query", ["sequence_motif_search", "dangling_references", "polymer_weight_check"]
)
def test_scans_largest_table_once_and_avoids_single_partition_shuffle(
    spark, settings, datasets, query
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    df = all_queries()[query](spark, datasets["odd"])
    df.collect()
    plan = get_executed_plan(df)
    assert plan.count("bronze_entity_poly_seq.parquet") == 1
    assert (
        "hetero" not in plan
        and "SinglePartition" not in plan
        and "NestedLoop" not in plan
    )


def test_scratch_dir_is_created_under_checkpoint_dir_and_removes_only_itself(
    spark, settings, tmp_path
):
    get_checkpoint_dir(spark)
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "another job").touch()
    with Scratch(spark, "trial") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [Path(tmp_path / "another job")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import Row, SparkSession

from cifhouse.queries.index import all_queries
from cifhouse.warehouse import Warehouse
from tests.support import samples

CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone far from UTC to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> dict[str, str]:
    root = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "odd": samples.write_dataset(
            tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
        ),
        "empty": samples.write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@dataclass
class QueryResult:
    data_dir: str
    columns: list[str]
    rows: list[Row]


@pytest.fixture(scope="module")
def running_queries(request, spark, datasets):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(query: str, dataset: str) -> QueryResult:
        df = all_queries()[query](spark, datasets[dataset])
        return QueryResult(datasets[dataset], df.columns, df.collect())

    tests = [item for item in request.session.items if item.module is request.module]
    test_params = [
        item.callspec.params for item in tests if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys((p["query"], p["dataset"]) for p in test_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, dataset) -> QueryResult:
    """Return the result of running the test's `query` on its `dataset`."""
    return running_queries[query, dataset].result()

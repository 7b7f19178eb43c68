import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(table(spark, make_edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return table(spark, [])

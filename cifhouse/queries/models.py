"""Queries that fit machine learning models to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics import models
from cifhouse.sources.dataset import Dataset


def method_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the experimental method for every entry, including those whose file does not specify one."""
    data = Dataset(spark, data_dir)
    return models.predict_methods(
        data.table("bronze_entity"), data.table("bronze_exptl")
    )


def polymer_weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every polymer's weight, to impute values that are unknown or failed to cast."""
    data = Dataset(spark, data_dir)
    return models.impute_weights(
        data.table("bronze_entity_poly_seq"), data.table("bronze_entity")
    )


def composition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group polymers by composition into five clusters, such as DNA, RNA, and membrane and fibrous proteins."""
    return models.cluster_compositions(
        Dataset(spark, data_dir).table("bronze_entity_poly_seq")
    )

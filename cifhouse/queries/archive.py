"""Queries that read and validate the archive of gzipped files."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.operators import worklist
from cifhouse.operators.changes import detect_changes
from cifhouse.operators.registry import with_match_counts
from cifhouse.plans.worklists import seed_from_drift
from cifhouse.quality.archive import summarize_folders
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.archive import FolderArchive, TableArchive
from cifhouse.sources.dataset import Dataset
from cifhouse.sources.remote import mirror_entries


def remote_archive_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the worklist entries' files into a copy of the mirror and report the resulting state of each."""
    data = Dataset(spark, data_dir)
    entries = worklist.entries(data.table("worklist")).select("experiment_id")
    return mirror_entries(entries, data.remote_url(), data.archive_tree()).report


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each worklist entry's document from the archive directory and report its state, size and hash."""
    data = Dataset(spark, data_dir)
    entries = worklist.entries(data.table("worklist")).drop("worklist_rows")
    landing_path = Scratch(spark, "landing").path("texts")
    return (
        FolderArchive(spark, data.archive_tree())
        .land(entries, landing_path)
        .drop("cif_text")
    )


def change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which worklist entries a refresh would load or skip, as a dry run that parses and writes nothing."""
    data = Dataset(spark, data_dir)
    changes = detect_changes(_read_worklist_hashes(data), data.table("registry"))
    return changes.select("experiment_id", "is_forced", "hash_sum", "status")


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows that match each worklist entry's current archive version."""
    data = Dataset(spark, data_dir)
    return with_match_counts(
        _read_worklist_hashes(data).select("experiment_id", "hash_sum"),
        data.table("registry"),
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and integrity of the whole archive by folder."""
    return summarize_folders(Dataset(spark, data_dir).archive())


def worklist_from_archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a worklist that would sync the registry with the archive, and return the drift between them."""
    data = Dataset(spark, data_dir)
    return seed_from_drift(data.sandbox("registry"), data.archive())


def _read_worklist_hashes(data: Dataset) -> DataFrame:
    return TableArchive(data.archive()).opened(worklist.entries(data.table("worklist")))

"""Input datasets: directories with one Parquet file or directory, `<table>.parquet`, per input table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cifhouse.functions.ids import normalize_id
from cifhouse.runtime.folder import Folder
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.tree import write_tree
from cifhouse.spec import DEFAULT_SPEC
from cifhouse.warehouse import Warehouse

SCHEMAS = {
    "worklist": "experiment_id string, is_forced boolean",
    "id_lines": "line_no bigint, line_text string",
    "archive_files": "file_path string, folder string, modified_ts timestamp, file_bytes binary",
    "remote_files": "file_path string, folder string, modified_ts timestamp, file_bytes binary",
    "fetched_files": "fetch_id bigint, experiment_id string, fetched_ts timestamp, cif_text string",
    "registry": "experiment_id string, run_ts timestamp, hash_sum string",
    "change_log": "experiment_id string, run_ts timestamp, hash_sum string",
    "bronze_entity": """seq_id bigint, experiment_id string, id string, details string, formula_weight double,
        pdbx_description string, pdbx_ec string, type string, pdbx_number_of_molecules int,
        src_method string""",
    "bronze_obs_spr": """seq_id bigint, experiment_id string, pdb_id string, replace_pdb_id string,
        date timestamp, details string, id string""",
    "bronze_entity_poly_seq": """seq_id bigint, experiment_id string, entity_id string, mon_id string,
        num int, hetero string""",
    "bronze_chem_comp": """seq_id bigint, experiment_id string, id string, formula string,
        formula_weight double, mon_nstd_flag string, name string, type string""",
    "bronze_exptl": "seq_id bigint, experiment_id string, entry_id string, method string",
    "stage_timings": """timing_id bigint, run_id bigint, experiment_id string, stage string,
        table_name string, started_ts timestamp, elapsed_s double""",
}


@dataclass(frozen=True)
class Dataset:
    """Reads input tables with their declared schemas and converts them to the formats that jobs expect."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def bronze(self) -> dict[str, DataFrame]:
        return self.tables(DEFAULT_SPEC.names)

    def archive(self) -> DataFrame:
        return self.table("archive_files")

    def archive_tree(self, name: str = "archive_files") -> str:
        """Export a table of files to a scratch directory tree and return its root."""
        root = Scratch(self.spark, "archive").location
        write_tree(self.table(name), root)
        return root

    def remote_url(self) -> str:
        """Export the remote archive to a directory tree and return its root URL."""
        return Folder(self.spark, self.archive_tree("remote_files")).uri

    def id_file(self) -> str:
        """Write the id lines as plain text to a scratch directory and return the output path."""
        path = Scratch(self.spark, "ids").path("ids.txt")
        self.table("id_lines").sortWithinPartitions("line_no").select(
            "line_text"
        ).write.text(path)
        return path

    def fetches(self) -> DataFrame:
        """Return the fetched CIF texts with normalized ids, ready for parsing."""
        return self.table("fetched_files").selectExpr(
            "fetch_id",
            f"{normalize_id('experiment_id')} AS experiment_id",
            "fetched_ts",
            "cif_text",
        )

    def sandbox(self, *names: str) -> Warehouse:
        """Create a scratch warehouse with one bucket per core, seeded with a copy of the named tables."""
        num_cores = self.spark.sparkContext.defaultParallelism
        warehouse = Warehouse(
            self.spark, Scratch(self.spark, "warehouse").location, buckets=num_cores
        )
        warehouse.adopt(self.tables(names))
        return warehouse

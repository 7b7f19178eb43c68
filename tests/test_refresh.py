"""Test refresh against an archive of one or two synthetic files that are modified between runs."""

import gzip
import shutil
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cifhouse.plans.refresh import RefreshAborted, RefreshOptions, refresh
from cifhouse.plans.worklists import backfill, seed_from_drift
from cifhouse.queries.recovery import PlannedStop, FaultInjectingWarehouse
from cifhouse.sources.dataset import SCHEMAS
from cifhouse.sources.tree import read_tree
from cifhouse.spec import DEFAULT_SPEC, Spec, SpecError
from cifhouse.warehouse import Warehouse
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    DOCUMENT,
    EDITED,
    MALFORMED,
    RAGGED,
    UNCONVERTIBLE,
    timestamp_at_day,
    gzip_text,
)


@dataclass
class RefreshHarness:
    warehouse: Warehouse
    archive: Path

    def put(self, entry: str, content: bytes) -> None:
        path = self.archive / plain.get_archive_path(entry)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    def run(self, *requests: tuple, **options) -> dict[str, str]:
        worklist_df = self.warehouse.spark.createDataFrame(
            requests or [("9zz1", False)], SCHEMAS["worklist"]
        )
        outcomes_df = refresh(
            self.warehouse, worklist_df, str(self.archive), RefreshOptions(**options)
        )
        return {row.experiment_id: row.status for row in outcomes_df.collect()}

    def rows(self, table_name: str) -> list:
        return sorted(self.warehouse.read(table_name).collect(), key=repr)

    def state(self) -> dict[str, list]:
        return {
            table_name: self.rows(table_name)
            for table_name in ("registry", *DEFAULT_SPEC.names)
        }


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("first")
    harness = RefreshHarness(
        Warehouse(spark, str(base_dir / "warehouse")), base_dir / "the archive"
    )
    harness.put("9ZZ1", gzip_text(DOCUMENT))
    assert harness.run(
        ("9zz1", False), ("9ZZ1", False), run_ts=timestamp_at_day(0)
    ) == {"9ZZ1": "new"}
    return base_dir


@pytest.fixture
def site(spark, first_load, tmp_path) -> RefreshHarness:
    """Return a harness for a copy of a warehouse preloaded with the sample document."""
    base_dir = shutil.copytree(first_load, tmp_path / "a copy")
    return RefreshHarness(
        Warehouse(spark, str(base_dir / "warehouse")), base_dir / "the archive"
    )


def test_loads_document_as_typed_rows(site):
    expected = {
        "bronze_entity": [
            (
                "1",
                None,
                573.43,
                "DNA (5'-D(*CP*G)-3')",
                None,
                "polymer",
                None,
                None,
                2,
                None,
            ),
            ("2", None, 18.015, "water", None, "water", None, None, 40, None),
        ],
        "bronze_obs_spr": [
            (
                "9ZZ1",
                "8ZZ1 8ZZ2",
                datetime(2001, 2, 3, tzinfo=UTC),
                "first line\nsecond # line",
                "SPRSDE",
            )
        ],
        "bronze_entity_poly_seq": [("1", "DC", 1, "n"), ("1", "DG", 2, "n")],
        "bronze_chem_comp": [
            ("HOH", None, 18.015, None, "WATER", None, None),
            ("DC", None, None, None, "2'-DEOXYCYTIDINE", None, None),
        ],
        "bronze_exptl": [("9ZZ1", "X-RAY DIFFRACTION")],
    }
    for table_name, rows in expected.items():
        assert_same_rows(
            [row[1:] for row in site.rows(table_name)], [("9ZZ1", *row) for row in rows]
        )
    for table_name in "registry", "change_log":
        assert_same_rows(
            site.rows(table_name),
            [("9ZZ1", timestamp_at_day(0), plain.hash_text(DOCUMENT))],
        )


def test_change_detection_ignores_recompression_and_line_endings(site):
    before = site.state()
    site.put(
        "9ZZ1", gzip.compress(DOCUMENT.replace("\n", "\r\n").encode(), compresslevel=1)
    )
    assert site.run() == {"9ZZ1": "skipped"}
    assert site.state() == before and site.rows("change_log") == []


@pytest.mark.parametrize(
    ("text", "flag", "status"),
    [(DOCUMENT + "2 C\n", False, "changed"), (DOCUMENT, None, "forced")],
)
def test_reload_assigns_new_seq_ids_and_current_timestamp(site, text, flag, status):
    before = site.rows("bronze_entity")
    start_ts = datetime.now(UTC)
    site.put("9ZZ1", gzip_text(text))
    assert site.run(("9zz1", flag)) == {"9ZZ1": status}
    after, [registry_row] = site.rows("bronze_entity"), site.rows("registry")
    assert_same_rows([row[1:] for row in after], [row[1:] for row in before])
    assert min(row.seq_id for row in after) > max(row.seq_id for row in before)
    assert start_ts <= registry_row.run_ts.astimezone(UTC) <= datetime.now(UTC)


def test_reload_deletes_rows_of_removed_category(site):
    site.put("9ZZ1", gzip_text(EDITED))
    site.run()
    assert (
        site.rows("bronze_obs_spr") == []
        and len(site.rows("bronze_entity_poly_seq")) == 4
    )


FAULTY_REQUESTS = [
    ("9zz1", False),
    ("1bad", False),
    ("1cut", False),
    ("1gon", False),
    (None, True),
]


def add_corrupt_files(harness: RefreshHarness) -> None:
    harness.put("9ZZ1", gzip_text(RAGGED))
    harness.put("1BAD", gzip_text(MALFORMED))
    harness.put("1CUT", gzip_text(DOCUMENT)[:-1])


def test_faulty_entries_are_rejected_with_reasons_and_keep_existing_rows(site):
    before = site.state()
    add_corrupt_files(site)
    site.run(*FAULTY_REQUESTS)
    assert site.state() == before
    assert {
        (row.experiment_id, row.status, row.reason) for row in site.rows("rejects")
    } == {
        ("9ZZ1", "ragged", "uneven lists for bronze_entity_poly_seq"),
        ("1BAD", "malformed", "open_quote"),
        ("1CUT", "unreadable", "not a complete gzip file of UTF-8 text"),
        ("1GON", "missing", "no such file"),
        (None, "null_id", "no id"),
    }


def test_abort_on_fault_reports_all_faulty_entries_and_writes_nothing(site):
    before = site.state()
    add_corrupt_files(site)
    site.put("1NEW", gzip_text(DOCUMENT))
    with pytest.raises(
        RefreshAborted, match="5 faulty entries.*1GON missing"
    ) as exc_info:
        site.run(("1new", False), *FAULTY_REQUESTS, abort_on_fault=True)
    assert {row.experiment_id for row in exc_info.value.offenders.collect()} == {
        "9ZZ1",
        "1BAD",
        "1CUT",
        "1GON",
        None,
    }
    assert site.state() == before
    assert site.run(("1new", False), abort_on_fault=True, strict_casts=True) == {
        "1NEW": "new"
    }


def test_run_with_limit_reports_null_and_missing_ids_before_cutoff(site):
    site.put("9ZZ2", gzip_text(DOCUMENT))
    requests = [
        (None, True),
        ("1gon", False),
        ("9zz1", False),
        ("9zz2", False),
        ("9zz3", False),
    ]
    with pytest.raises(RefreshAborted, match="2 faulty entries"):
        site.run(*requests, limit=1, abort_on_fault=True)
    assert site.run(*requests, limit=1) == {
        None: "null_id",
        "1GON": "missing",
        "9ZZ1": "skipped",
    }


def test_cast_failures_abort_only_with_strict_casts(site):
    before = site.state()
    site.put("9ZZ1", gzip_text(UNCONVERTIBLE))
    with pytest.raises(RefreshAborted) as exc_info:
        site.run(strict_casts=True)
    assert {row.raw_value for row in exc_info.value.offenders.collect()} == {
        "1.23(4)",
        "1.5",
        "2001-02-30",
    }
    assert site.state() == before
    site.run()
    assert [row.date for row in site.rows("bronze_obs_spr")] == [None]


def test_interrupted_run_leaves_registry_unchanged_and_next_run_recovers(spark, site):
    registry = site.rows("registry")
    site.put("9ZZ1", gzip_text(EDITED))
    with pytest.raises(PlannedStop):
        RefreshHarness(
            FaultInjectingWarehouse(spark, site.warehouse.location), site.archive
        ).run()
    first_ids = {row.seq_id for row in site.rows("bronze_entity_poly_seq")}
    assert site.rows("registry") == registry and len(first_ids) == 4

    assert site.run() == {"9ZZ1": "changed"}
    second_ids = [row.seq_id for row in site.rows("bronze_entity_poly_seq")]
    assert len(second_ids) == 4 and first_ids.isdisjoint(second_ids)


def test_new_column_is_null_until_backfilled(site):
    extended_spec = DEFAULT_SPEC.widened(
        {"bronze_exptl": {"_atom_site.label_atom_id": "string"}}
    )
    assert site.run(spec=extended_spec) == {"9ZZ1": "skipped"}
    assert [row.label_atom_id for row in site.rows("bronze_exptl")] == [None]
    backfill(site.warehouse, str(site.archive), RefreshOptions(spec=extended_spec))
    assert [row.label_atom_id for row in site.rows("bronze_exptl")] == ["O5'"]


def test_rejects_table_subset_that_omits_existing_table(site):
    with pytest.raises(SpecError, match="bronze_entity"):
        site.run(tables=("bronze_exptl",))


def test_tag_and_table_names_allow_sql_keywords_and_special_characters(site):
    site.put(
        "1ODD",
        gzip_text(
            "data_x _m.U[1][1] 0.125 _m.it's a _m.raw b _m.position c _m.status d"
        ),
    )
    tags = {"_m.U[1][1]": "decimal(3,2)"} | dict.fromkeys(
        ["_m.it's", "_m.raw", "_m.position", "_m.status"], "string"
    )
    site.run(("1odd", False), spec=Spec.of({"select": tags}))
    assert site.rows("select")[0][1:] == ("1ODD", Decimal("0.13"), "a", "b", "c", "d")


def test_seed_from_drift_queues_new_and_changed_entries(spark, site):
    site.put("9ZZ1", gzip_text(EDITED))
    site.put("1NEW", gzip_text(DOCUMENT))
    site.put("1CUT", b"not gzip")
    drift_df = seed_from_drift(site.warehouse, read_tree(spark, str(site.archive)))
    drift_by_entry = {row.experiment_id: row.drift for row in drift_df.collect()}
    assert drift_by_entry == {
        "9ZZ1": "changed",
        "1NEW": "unregistered",
        "1CUT": "unreadable",
    }
    assert site.run(*site.rows("worklist")) == {"9ZZ1": "changed", "1NEW": "new"}
    assert not any(row.is_forced for row in site.rows("worklist"))


def test_nonexistent_archive_raises_instead_of_reporting_missing_files(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        RefreshHarness(warehouse, tmp_path / "nowhere").run()

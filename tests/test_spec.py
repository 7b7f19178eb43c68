import json

import pytest

from cifhouse.plans.deploy import deploy, evolve_schema
from cifhouse.spec import DEFAULT_SPEC, Spec, SpecError


def test_spec_from_json_preserves_field_order(spark, tmp_path):
    path = tmp_path / "spec.json"
    path.write_text(
        json.dumps({"t": {"_z.b.c": "DECIMAL(9, 3)", "_a.U[1][1]": "varchar(3)"}})
    )
    fields = Spec.from_json_file(path)["t"].fields
    assert [field.simpleString() for field in fields] == [
        "b_c:decimal(9,3)",
        "U[1][1]:string",
    ]


def test_extending_spec_appends_tags_and_tables():
    extended_spec = DEFAULT_SPEC.widened(
        {"bronze_exptl": {"_exptl.details": "string"}, "cell": {"_cell.a": "int"}}
    )
    assert extended_spec.names == [*DEFAULT_SPEC.names, "cell"]
    assert extended_spec["bronze_exptl"].tags == [
        "_exptl.entry_id",
        "_exptl.method",
        "_exptl.details",
    ]
    assert len(DEFAULT_SPEC.tags) == 28


@pytest.mark.parametrize(
    "tables",
    [
        {},
        {"t": {}},
        {"../t": {"_a.b": "int"}},
        {"t": {"_nodot": "int"}},
        {"t": {"_a.name": "int", "_b.NAME": "int"}},
        {"t": {"_a.seq_id": "int"}},
        {"t": {"_a.b": "int"}, "T": {"_a.b": "int"}},
        {"t": {"_a.b": "array<int>"}},
        {"t": {"_a.b": "no such type"}},
        {"Registry": {"_a.b": "int"}},
    ],
)
def test_rejects_invalid_specs(warehouse, tables):
    with pytest.raises(SpecError):
        evolve_schema(warehouse, Spec.of(tables))


@pytest.mark.parametrize(
    "changed",
    [{"t": {"_a.b": "double"}}, {"t": {"_a.B": "int"}}, {"T": {"_a.b": "int"}}],
)
def test_rejects_type_or_case_changes_without_modifying_tables(warehouse, changed):
    evolve_schema(warehouse, Spec.of({"t": {"_a.b": "int"}}))
    tables_before = warehouse.tables()
    with pytest.raises(SpecError):
        evolve_schema(warehouse, Spec.of({"harmless": {"_c.d": "int"}} | changed))
    assert warehouse.tables() == tables_before


def test_evolve_schema_reports_added_columns_once_and_keeps_existing_columns(warehouse):
    deploy(warehouse)
    added_fields = evolve_schema(warehouse, DEFAULT_SPEC)
    assert [field.name for field in added_fields["bronze_exptl"]] == [
        "entry_id",
        "method",
    ]
    assert not any(evolve_schema(warehouse, DEFAULT_SPEC).values())
    evolve_schema(warehouse, Spec.of({"bronze_exptl": {"_exptl.details": "string"}}))
    assert warehouse.read("bronze_exptl").columns == [
        "seq_id",
        "experiment_id",
        "entry_id",
        "method",
        "details",
    ]

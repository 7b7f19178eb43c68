"""Small test inputs covering edge cases. All data is synthetic, including the corrupted files."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cifhouse.sources.dataset import SCHEMAS
from cifhouse.spec import DEFAULT_SPEC
from tests.support import plain

NAN, INFINITY = float("nan"), float("inf")
AMINO_ACIDS = "ALA ARG ASN ASP CYS GLN GLU GLY HIS ILE LEU LYS MET PHE PRO SER THR TRP TYR VAL".split()

SUPERSESSION = """\
_pdbx_database_PDB_obs_spr.id             SPRSDE
_pdbx_database_PDB_obs_spr.date           2001-02-03
_pdbx_database_PDB_obs_spr.pdb_id         9ZZ1
_pdbx_database_PDB_obs_spr.replace_pdb_id '8ZZ1 8ZZ2'
_pdbx_database_PDB_obs_spr.details
;first line
second # line
;
"""

DOCUMENT = f"""\
data_9ZZ1
# a comment
_exptl.entry_id 9ZZ1
_exptl.method   'X-RAY DIFFRACTION'   # a trailing comment
{SUPERSESSION}\
loop_
_entity.id
_entity.type
_entity.pdbx_description
_entity.formula_weight
_entity.pdbx_number_of_molecules
_entity.details
1 polymer "DNA (5'-D(*CP*G)-3')" 573.43 2 ?
2 water   water
18.015 40 .
loop_
_entity_poly_seq.entity_id
_entity_poly_seq.num
_entity_poly_seq.mon_id
_entity_poly_seq.hetero
1 1 DC n
1 2 DG n
loop_
_chem_comp.id
_chem_comp.name
_chem_comp.formula_weight
HOH WATER 18.015
DC  '2'-DEOXYCYTIDINE' ?
loop_
_atom_site.id
_atom_site.label_atom_id
1 "O5'"
"""

EDITED = DOCUMENT.replace(SUPERSESSION, "").replace(
    "1 2 DG n", "1 2 DA y\n1 2 DG y\n1 3 DT n"
)
RAGGED = DOCUMENT.replace("1 2 DG n", "1 2 DG")
MALFORMED = DOCUMENT + "2 'never closed\n"
UNCONVERTIBLE = DOCUMENT.replace("573.43 2", "1.23(4) 1.5").replace(
    "2001-02-03", "2001-02-30"
)

TEXTS = {
    "9ZZ1": DOCUMENT,
    "100D": DOCUMENT.replace("\n", "\r\n"),
    "402D": DOCUMENT.replace("\n", "\r"),
    "7E004001": EDITED,
    "1RAG": RAGGED,
    "2RAG": "data_x loop_ _exptl.entry_id _exptl.method only",
    "1BAD": MALFORMED,
    "2BAD": "",
    "3BAD": "data_x _a.b 1 _a.b",
    "4BAD": "data_x loop_\n;open",
    "1CAS": UNCONVERTIBLE,
    "2CAS": DOCUMENT.replace("18.015 40", "'' 3000000000").replace(
        "1 1 DC", "1 ' +01 ' DC"
    ),
    "1NIL": "DATA_ LOOP_ _entity.id _entity.type",
    "1CEL": "data_x _cell.length_a 1.0005 _cell.length_b 1234567 _a.b.c 'é' _nodot '?' _EXPTL.method x",
    "2CEL": "data_x loop_ _exptl.method '' ?x _exptl.crystals_number 3",
    "3CEL": DOCUMENT
    + "_exptl.crystals_number 07 _pdbx_audit_revision_history.revision_date 2001-02-03",
}


def timestamp_at_day(days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days)


def gzip_text(text: str) -> bytes:
    return gzip.compress(text.encode())


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset as Parquet files. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    entries = [*TEXTS, "1CUT", "2CUT", "3CUT", "4CUT", "1TWO", "1GON", "1MIS"]
    edge_case_ids = [
        None,
        None,
        "",
        "x",
        " 9zz1",
        "9zz1 ",
        "é9zz1",
        'a");--',
        "a../x",
        "z" * 300,
    ]
    worklist = [(entry.lower(), False) for entry in entries] + [
        (entry, True) for entry in edge_case_ids
    ]
    worklist += [("100D", None), ("402d", True), ("402D", False), ("3bad", True)]
    id_lines = ["9zz1", "9ZZ1\t ", "", " \N{IDEOGRAPHIC SPACE}", " 100d", "402d\xa0"]
    id_lines += ["1rag\r1cut", "1cas\r", "a,'b'", "9zz1"]

    registered_ids = [
        "9ZZ1",
        "100D",
        "402D",
        "402D",
        "1BAD",
        "3BAD",
        "2RAG",
        "1CAS",
        "2CEL",
        "3CEL",
    ]
    registry = [
        (entry, timestamp_at_day(-9), plain.hash_text(TEXTS[entry]))
        for entry in registered_ids
    ]
    registry += [
        (entry, timestamp_at_day(-5), digit * 32)
        for entry in ("1CAS", "2CAS")
        for digit in "07f"
    ]
    registry += [
        (entry, timestamp_at_day(-5), "0" * 32)
        for entry in ("7E004001", "1RAG", "1GON", "1CUT", "1NIL")
    ]
    change_log = [
        registry[0],
        ("402D", timestamp_at_day(-20), "b" * 32),
        ("5NEW", timestamp_at_day(1), "a" * 32),
        ("5NEW", timestamp_at_day(1), "c" * 32),
    ]

    texts = [*TEXTS.values(), None]
    fetches = [
        (entry.lower(), timestamp_at_day(40), text) for entry, text in TEXTS.items()
    ]
    fetches += [
        (
            rng.choice(["3KD8W", "3kd8w", "100D"]),
            timestamp_at_day(rng.randint(70, 80) / 2),
            t,
        )
        for t in texts * 3
    ]
    fetches += [
        ("9ZZ1", timestamp_at_day(41), None),
        ("1NUL", timestamp_at_day(41), None),
    ]
    return _make_bronze_tables(rng) | {
        "worklist": worklist,
        "id_lines": list(enumerate(id_lines)),
        "archive_files": _make_archive_files(),
        "remote_files": _make_remote_files(),
        "fetched_files": _assign_random_ids(rng, fetches),
        "registry": registry,
        "change_log": [*change_log, change_log[-1]],
        "stage_timings": _make_timings(rng),
    }


def _make_archive_files() -> list[tuple]:
    valid_gzip = gzip_text(DOCUMENT)
    files = {
        plain.get_archive_path(entry): gzip_text(text) for entry, text in TEXTS.items()
    } | {
        "cu/1cut.cif.gz": valid_gzip[:-9],
        "cu/2cut.cif.gz": b"",
        "cu/3cut.cif.gz": gzip.compress(b"data_\xff"),
        "cu/4cut.cif.gz": valid_gzip + b"junk",
        "tw/1two.cif.gz": gzip_text(DOCUMENT[:99]) + gzip_text(DOCUMENT[99:]),
        "un/1unl.cif.gz": valid_gzip,
        "zz/1mis.cif.gz": valid_gzip,
        "zz/9zz1.cif.gz.tmp": b"half",
        "x.cif.gz": valid_gzip,
    }
    return [
        (path, path.rpartition("/")[0], timestamp_at_day(-len(content)), content)
        for path, content in files.items()
    ]


def _make_remote_files() -> list[tuple]:
    overrides = {
        "9ZZ1": b"broken",
        "1CUT": gzip_text(DOCUMENT),
        "1GON": gzip_text(EDITED),
        "2CEL": gzip_text(RAGGED),
    }
    files = {
        path: content
        for path, _, _, content in _make_archive_files()
        if path != plain.get_archive_path("3CEL")
    }
    files |= {
        plain.get_archive_path(entry): content for entry, content in overrides.items()
    }
    return [
        (path, path.rpartition("/")[0], timestamp_at_day(0), content)
        for path, content in files.items()
    ]


def _make_bronze_tables(rng: random.Random) -> dict[str, list[tuple]]:
    tables = {}
    for table in DEFAULT_SPEC:
        columns = StructType.fromDDL(SCHEMAS[table.name]).names[2:]
        documents = [
            ("9ZZ1", DOCUMENT),
            ("100D", DOCUMENT),
            ("100D", DOCUMENT),
            ("402D", EDITED),
            ("1NIL", DOCUMENT),
        ]
        tables[table.name] = [
            (entry, *map(row.get, columns))
            for entry, text in documents
            for row in plain.extract_typed_rows(text, table)
        ]

    seq_a, seq_b, seq_c = (
        rng.choices(AMINO_ACIDS, k=length) for length in (60, 20, 19)
    )
    his_tagged_seq = (
        ["HIS"] * 7 + seq_a + ["ASN", "PRO", "SER", "ASN", "ASN", "THR", "THR"]
    )
    chains = {
        "1AAA": [seq_a, seq_c],
        "2AAA": [seq_a, seq_a, seq_b],
        "3AAA": [[name.lower() for name in seq_b], his_tagged_seq],
        "4AAA": [seq_c, seq_a[3:], ["ASN", "ALA"], ["SER"]],
        "5AAA": [[*seq_a[:30], "UNK", *seq_a[31:]], his_tagged_seq, ["A-B", "C"]],
        "6AAA": [["A", "B-C"]],
    }
    for entry, polymers in chains.items():
        for entity_id, chain in enumerate(polymers, 1):
            start, step = rng.choice(
                [(1, 1), (4090, 1), (-20, 3), (1, 3000), (1, 9000)]
            )
            tables["bronze_entity_poly_seq"] += [
                (entry, str(entity_id), name, start + step * position, "n")
                for position, name in enumerate(chain)
            ]
            for weight in rng.sample(
                [110.0 * len(chain), 111.0 * len(chain), None, -1.0], 2
            ):
                ec = rng.choice(
                    [
                        "3.4.-.-",
                        " 3.4.21.4 ,3.4.21.4,03.1.1.1",
                        "1.-.2.3",
                        "1.2.3",
                        "1.2.3.4\n",
                        "",
                    ]
                )
                tables["bronze_entity"].append(
                    (entry, str(entity_id), None, weight, ec, ec, "polymer", 2, None)
                )
        tables["bronze_chem_comp"] += [
            (
                entry,
                rng.choice([name, name.lower()]),
                None,
                rng.choice([120.0, 130.5]),
                "y",
                rng.choice("éZ"),
                None,
            )
            for name in [*AMINO_ACIDS, "ALA"]
        ]
        tables["bronze_exptl"] += [
            (
                entry,
                rng.choice([entry, "x", None]),
                rng.choice(["nmr", "NMR", "X", None]),
            )
        ] * 2
    tables["bronze_exptl"].append(("2AAA", "2AAA", "unknown"))
    tables["bronze_chem_comp"].append(("1AAA", None, None, None, None, None, None))
    tables["bronze_entity_poly_seq"] += [
        (
            "7AAA",
            *(
                rng.choice(values)
                for values in (
                    ["1", "2", None],
                    ["ALA", "ala", None],
                    [1, 2, None],
                    "yn",
                )
            ),
        )
        for _ in range(25)
    ] + [
        ("8AAA", "1", "ALA", None, None),
        ("8AAA", "2", "A", -(2**31), None),
        ("8AAA", "2", "C", 2**31 - 1, None),
    ]

    edges = [(f"C{step + 1}", f"c{step}") for step in range(30)]
    edges += [
        ("C5", "S0"),
        ("END", "S0, s0\tS1\n"),
        ("END", "C20"),
        ("L1", "L0"),
        ("L2", "L1"),
        ("L0", "L2 L0,IN"),
    ]
    edges += [("O1", "O0"), ("O0", "O1"), ("C29", "O1"), ("SELF", "self")]
    edges += [(None, "A"), ("A", None), ("", "B"), ("A", "")]
    tables["bronze_obs_spr"] += [
        ("1AAA", new, old, rng.choice([timestamp_at_day(-99), None]), None, None)
        for new, old in edges * 2
    ]
    return {name: _assign_random_ids(rng, rows) for name, rows in tables.items()}


def _make_timings(rng: random.Random) -> list[tuple]:
    durations = [0.25, 0.5, 2.0, 2.0, -1.0, None, NAN, INFINITY]
    rows = [
        (
            rng.randint(1, 3),
            rng.choice(["9ZZ1", "1AAA", "2AAA", "NONE", None]),
            rng.choice(["deleting", "Deleting", "inserting"]),
            rng.choice(["bronze_exptl", None]),
            timestamp_at_day(rng.randint(0, 9) / 48),
            rng.choice(durations),
        )
        for _ in range(150)
    ]
    rows += [
        (4, "1AAA", "balanced", None, timestamp_at_day(0), seconds)
        for seconds in (1.0, -1.0)
    ]
    rows_with_ids = _assign_random_ids(
        rng, [*rows, (5, None, "unmeasured", None, timestamp_at_day(0), None)]
    )
    return rows_with_ids + rows_with_ids[::4]


def _assign_random_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique ID to each row. The IDs are non-contiguous and unordered."""
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(1, 9999), len(rows)), rows, strict=True)
    ]

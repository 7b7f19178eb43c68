"""Pure-Python reference implementation of the load, one character and entry at a time.

It shares no logic with the library.
"""

import gzip
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import cache

import pyarrow.parquet as pq

from cifhouse.spec import DEFAULT_SPEC, Spec, TableSpec

RELOAD_STATUSES = ("new", "changed", "forced")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokens(text: str) -> Iterator[tuple[str, str]]:
    lines = iter(re.split(r"\r\n|\r|\n", text))
    for line in lines:
        if line.startswith(";"):
            field_lines = [line[1:]]
            while (line := next(lines, None)) is not None and not line.startswith(";"):
                field_lines.append(line)
            if line is None:
                yield "open_text_field", ""
                return
            yield "value", "\n".join(part.rstrip(" \t") for part in field_lines)
            line = line[1:]
        rest = line + " "
        while (rest := rest.lstrip(" \t")) and rest[0] != "#":
            if rest[0] in "'\"":
                quote_ends = [
                    i
                    for i in range(1, len(rest) - 1)
                    if rest[i] == rest[0] and rest[i + 1] in " \t"
                ]
                if not quote_ends:
                    yield "open_quote", ""
                    return
                yield "value", rest[1 : quote_ends[0]]
                rest = rest[quote_ends[0] + 1 :]
            else:
                token, rest = re.split("[ \t]", rest, maxsplit=1)
                yield _classify_unquoted_token(token), token
    yield "end", ""


def _classify_unquoted_token(token: str) -> str:
    if token.lower() == "loop_":
        return "loop"
    if token.lower().startswith("data_"):
        return "header"
    return "tag" if token[0] == "_" else "value"


@cache
def read(text: str) -> str | dict[str, list[str]]:
    """Parse mmCIF text and return its values by tag, or the code of the first parse error."""
    state = "start"
    values_by_tag = {}
    current_tags = []
    value_index = 0
    for kind, token in tokens(text):
        error_checks = {
            kind: kind.startswith("open_"),
            "no_header": state == "start" and kind != "header",
            "tag_without_value": state == "pair" and kind != "value",
            "loop_without_tags": state == "loop_tags"
            and not current_tags
            and kind != "tag",
            "second_block": state != "start" and kind == "header",
            "repeated_tag": kind == "tag" and token in values_by_tag,
            "value_without_tag": state == "between" and kind == "value",
        }
        if any(error_checks.values()):
            return next(error for error, failed in error_checks.items() if failed)
        if kind == "tag":
            values_by_tag[token] = []
            state, current_tags = (
                (state, [*current_tags, token])
                if state == "loop_tags"
                else ("pair", [token])
            )
        elif kind == "value":
            values_by_tag[current_tags[value_index % len(current_tags)]].append(token)
            state = "between" if state == "pair" else "loop_values"
            value_index = value_index + 1
        else:
            state = "loop_tags" if kind == "loop" else "between"
            current_tags = []
            value_index = 0
    return values_by_tag


def verdict(text: str, spec: Spec = DEFAULT_SPEC) -> str:
    parsed = read(text)
    if isinstance(parsed, str):
        return "malformed"
    is_ragged = any(
        len({len(parsed[tag]) for tag in table.tags if tag in parsed}) > 1
        for table in spec
    )
    return "ragged" if is_ragged else "sound"


def cast_value(value: str, sql_type: str):
    try:
        if value in ("?", "."):
            return None
        if sql_type == "int":
            return int(value) if -(2**31) <= int(value) < 2**31 else None
        if sql_type == "timestamp":
            return datetime.fromisoformat(value.strip()).replace(tzinfo=UTC)
        return float(value) if sql_type == "double" else value
    except ValueError:
        return None


def extract_typed_rows(text: str, spec: TableSpec) -> list[dict]:
    parsed = read(text)
    return [
        {
            c.name: (
                cast_value(parsed[c.tag][i], c.sql_type) if c.tag in parsed else None
            )
            for c in spec.columns
        }
        for i in range(max(len(parsed.get(tag, ())) for tag in spec.tags))
    ]


def hash_text(text: str | None) -> str | None:
    return (
        None
        if text is None
        else hashlib.md5(re.sub(r"\r\n?", "\n", text).encode()).hexdigest()
    )


def get_archive_path(entry: str) -> str:
    return f"{entry.lower()[1:3]}/{entry.lower()}.cif.gz"


def decompress_text(content: bytes) -> str | None:
    try:
        return gzip.decompress(content).decode() if content else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


class PlainWarehouse:
    """In-memory registry and bronze tables keyed by entry, loaded from a dataset unless `empty` is set."""

    def __init__(self, data_dir: str, empty: bool = False):
        self.files = {
            row["file_path"]: decompress_text(row["file_bytes"])
            for row in table(data_dir, "archive_files")
        }
        self.forced = defaultdict(bool)
        self.requests = Counter()
        for row in table(data_dir, "worklist"):
            entry = row["experiment_id"] and row["experiment_id"].upper()
            self.requests[entry] += 1
            if entry is not None:
                self.forced[entry] |= row["is_forced"] is not False
        self.registry = {}
        self.rows = {name: defaultdict(list) for name in DEFAULT_SPEC.names}
        if not empty:
            for row in table(data_dir, "registry"):
                self.registry.setdefault(row["experiment_id"], []).append(
                    (row["run_ts"], row["hash_sum"])
                )
            for name, rows_by_entry in self.rows.items():
                for row in table(data_dir, name):
                    rows_by_entry[row["experiment_id"]].append(row)

    def text(self, entry: str) -> str | None:
        return self.files.get(get_archive_path(entry))

    def hash(self, entry: str) -> str | None:
        return hash_text(self.text(entry))

    def matches(self, entry: str) -> int:
        return sum(
            hash_sum == self.hash(entry) for _, hash_sum in self.registry.get(entry, ())
        )

    def file_state(self, entry: str) -> str:
        if get_archive_path(entry) not in self.files:
            return "missing"
        return "unreadable" if self.text(entry) is None else "ok"

    def change(self, entry: str, forced: bool) -> str:
        if self.file_state(entry) != "ok":
            return self.file_state(entry)
        if not self.matches(entry):
            return "changed" if entry in self.registry else "new"
        return "forced" if forced else "skipped"

    def is_sound(self, entry: str) -> bool:
        return self.text(entry) is not None and verdict(self.text(entry)) == "sound"

    def refresh(
        self, forced: dict[str, bool], run_ts: datetime, spec: Spec = DEFAULT_SPEC
    ) -> dict[str, str]:
        statuses = {}
        for entry, is_forced in forced.items():
            status = self.change(entry, is_forced)
            if status in RELOAD_STATUSES and verdict(self.text(entry), spec) != "sound":
                status = verdict(self.text(entry), spec)
            if status in RELOAD_STATUSES:
                for table_spec in spec:
                    self.rows[table_spec.name][entry] = extract_typed_rows(
                        self.text(entry), table_spec
                    )
                self.registry[entry] = [(run_ts, self.hash(entry))] * len(
                    self.registry.get(entry, [None])
                )
            statuses[entry] = status
        return statuses

    def last_load(self, entry: str) -> tuple:
        return max(self.registry.get(entry, [(None, None)]))

    def counts(self, entry: str) -> list[int]:
        return [
            len(rows_by_entry.get(entry, ())) for rows_by_entry in self.rows.values()
        ]

    def listing(self, spec: TableSpec) -> list[tuple]:
        return [
            (
                entry,
                row.get("seq_id"),
                *(row.get(column.name) for column in spec.columns),
            )
            for entry, rows in self.rows[spec.name].items()
            for row in rows
        ]

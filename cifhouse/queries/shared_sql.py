"""Common table expressions (CTEs) shared by the SQL queries."""

from cifhouse.spec import DEFAULT_SPEC, ColumnSpec, Spec, TableSpec

ENTRIES_CTE = """
entries AS (
    SELECT upper(experiment_id) AS experiment_id, bool_or(is_forced IS NOT FALSE) AS is_forced,
           count(*) AS worklist_rows
    FROM worklist WHERE experiment_id IS NOT NULL GROUP BY 1)"""

STORED_ROWS_CTE = "stored AS ({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, experiment_id, seq_id FROM {name}"
        for name in DEFAULT_SPEC.names
    )
)

VERSIONS_CTE = r"""
texts AS (
    SELECT fetch_id, upper(experiment_id) AS experiment_id, fetched_ts,
           regexp_replace(cif_text, '\r\n?', chr(10), 'g') AS body
    FROM fetched_files),
versions AS (SELECT fetch_id, experiment_id, fetched_ts, md5(body) AS hash_sum FROM texts)"""

_TOKEN_PATTERN = (
    r"""(?m)^;(?s:.*?)\n;|^;(?s:.*)|''.*?''(?:[ \t]|$)|".*?"(?:[ \t]|$)|#.*|[^ \t\n]+"""
)

# `faults` has one row per malformed text. For well-formed texts, `cells` has one row per value and `lists` one per tag.
SHREDDED_CTE = rf"""{VERSIONS_CTE},
words AS (
    SELECT fetch_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT fetch_id, list_append(regexp_extract_all(body || chr(10), '{_TOKEN_PATTERN}'), '') AS found
          FROM texts WHERE body IS NOT NULL)),
tokens AS (
    SELECT fetch_id, place,
           CASE WHEN word = '' THEN 'end'
                WHEN ends_with(word, chr(10)) THEN 'open_text_field'
                WHEN regexp_full_match(word, '(''.*''|".*")[ \t]?') THEN 'value'
                WHEN word[1] IN ('''', '"') THEN 'open_quote'
                WHEN word[1] = '_' THEN 'tag'
                WHEN lower(word) = 'loop_' THEN 'loop'
                WHEN starts_with(lower(word), 'data_') THEN 'header'
                ELSE 'value' END AS kind,
           CASE WHEN contains(word, chr(10)) THEN regexp_replace(word[2:-3], '(?m)[ \t]+$', '', 'g')
                WHEN word[1] IN ('''', '"') THEN rtrim(word, ' ' || chr(9))[2:-2]
                ELSE word END AS text
    FROM words WHERE NOT starts_with(word, '#')),
marked AS (
    SELECT *, kind = 'tag' AND last_value(nullif(kind, 'tag') IGNORE NULLS)
                  OVER (PARTITION BY fetch_id ORDER BY place) IS DISTINCT FROM 'loop' AS opens_pair
    FROM tokens),
placed AS (
    SELECT *, lag(kind) OVER so_far AS previous_kind, lag(opens_pair) OVER so_far AS follows_pair_tag,
           max(place) FILTER (opens_pair OR kind IN ('loop', 'header')) OVER so_far AS block,
           max(place) FILTER (kind = 'loop') OVER so_far AS last_loop,
           row_number() OVER (PARTITION BY fetch_id, kind, text ORDER BY place) AS occurrence
    FROM marked WINDOW so_far AS (PARTITION BY fetch_id ORDER BY place)),
faults AS (
    SELECT fetch_id, arg_min(fault, place) AS fault
    FROM (SELECT fetch_id, place,
                 CASE WHEN kind IN ('open_quote', 'open_text_field') THEN kind
                      WHEN previous_kind IS NULL THEN if(kind = 'header', NULL, 'no_header')
                      WHEN follows_pair_tag AND kind != 'value' THEN 'tag_without_value'
                      WHEN previous_kind = 'loop' AND kind != 'tag' THEN 'loop_without_tags'
                      WHEN kind = 'header' THEN 'second_block'
                      WHEN kind = 'tag' AND occurrence > 1 THEN 'repeated_tag'
                      WHEN kind = 'value' AND NOT follows_pair_tag AND block IS DISTINCT FROM last_loop
                          THEN 'value_without_tag' END AS fault
          FROM placed)
    WHERE fault IS NOT NULL GROUP BY fetch_id),
dealt AS (
    SELECT fetch_id, block, kind, text,
           row_number() OVER (PARTITION BY fetch_id, block, kind ORDER BY place) - 1 AS turn,
           count(*) FILTER (kind = 'tag') OVER (PARTITION BY fetch_id, block) AS width
    FROM placed ANTI JOIN faults USING (fetch_id)),
tags AS (SELECT fetch_id, block, turn, text AS tag FROM dealt WHERE kind = 'tag'),
cells AS (
    SELECT fetch_id, tag, row_no, value
    FROM tags JOIN (SELECT fetch_id, block, turn % width AS turn, (dealt.turn // width + 1)::INT AS row_no,
                           text AS value
                    FROM dealt WHERE kind = 'value') USING (fetch_id, block, turn)),
lists AS (
    SELECT fetch_id, tag, count(value)::INT AS list_length
    FROM tags LEFT JOIN cells USING (fetch_id, tag) GROUP BY ALL)"""


def build_cast_sql(value: str, column: ColumnSpec) -> str:
    """Return a SQL expression that casts a raw value to the column's type."""
    if column.sql_type == "string":
        return f"nullif(nullif({value}, '?'), '.')"
    if column.sql_type == "timestamp":
        return f"timezone('UTC', try_cast({value} AS TIMESTAMP))"
    if column.sql_type in ("int", "bigint"):
        return rf"try_cast(regexp_extract({value}, '^\s*[+-]?\d+\s*$') AS {column.sql_type})"
    return f"try_cast({value} AS {column.sql_type})"


def parsed(spec: Spec = DEFAULT_SPEC) -> str:
    """Extend `SHREDDED_CTE` with `verdicts` (validation status per fetch), `winners` (latest valid fetch per
    entry), and `raw_<table>` and `typed_<table>` CTEs for each table in the spec."""
    spec_values = ", ".join(
        f"('{t.name}', '{c.name}', '{c.tag}')" for t in spec for c in t.columns
    )
    cast_checks = " ".join(
        f"WHEN '{c.tag}' THEN {build_cast_sql('value', c)} IS NOT NULL"
        for t in spec
        for c in t.columns
    )
    return f"""{SHREDDED_CTE},
spec(table_name, column_name, tag) AS (VALUES {spec_values}),
extents AS (
    SELECT fetch_id, table_name, min(list_length) AS min_length, max(list_length) AS max_length
    FROM lists JOIN spec USING (tag) GROUP BY ALL),
verdicts AS (
    SELECT *, CASE WHEN hash_sum IS NULL THEN 'failed'
                   WHEN fetch_id IN (SELECT fetch_id FROM faults) THEN 'malformed'
                   WHEN fetch_id IN (SELECT fetch_id FROM extents WHERE min_length < max_length) THEN 'ragged'
                   ELSE 'sound' END AS verdict
    FROM versions),
winners AS (
    SELECT * FROM verdicts WHERE verdict = 'sound'
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY fetched_ts DESC, fetch_id DESC) = 1),
spec_cells AS (SELECT *, CASE tag {cast_checks} END AS is_filled FROM cells JOIN spec USING (tag)),
{", ".join(map(_build_table_ctes, spec))}"""


def _build_table_ctes(table: TableSpec) -> str:
    tags = ", ".join(f"'{column.tag}'" for column in table.columns)
    raw_columns = ", ".join(
        f"""min(value) FILTER (tag = '{c.tag}') AS "{c.name}" """ for c in table.columns
    )
    typed_columns = ", ".join(
        f"""{build_cast_sql(f'raw."{c.name}"', c)} AS "{c.name}" """
        for c in table.columns
    )
    return f"""
raw_{table.name} AS (
    SELECT fetch_id, row_no, experiment_id, {raw_columns}
    FROM cells JOIN versions USING (fetch_id) WHERE tag IN ({tags}) GROUP BY fetch_id, row_no, experiment_id),
typed_{table.name} AS (SELECT fetch_id, row_no, experiment_id, {typed_columns} FROM raw_{table.name} AS raw)"""


PARSED_CTE = parsed()

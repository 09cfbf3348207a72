"""DuckDB common table expressions (CTEs) shared by the queries' SQL statements."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from offerloom.layouts import DEFAULT_LABELS, V1, V2, V2_TEXT_FIELDS, Layout

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
ASSIGNMENT_PATTERN = "[a-z]+[0-9]+=[1-9][0-9]{0,8}"


def list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def lowered(expr: str) -> str:
    """Build an expression that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def amount(price: str) -> str:
    """Build an expression that casts a plain numeric price to a decimal, or else yields null."""
    is_numeric = rf"regexp_full_match({price}, '[0-9]{{1,12}}(\.[0-9]{{1,4}})?')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST({price} AS DECIMAL(16, 4)) END"


def strip_brackets(value: str) -> str:
    """Build an expression that strips a property value's enclosing brackets and their padding."""
    stripped = f"regexp_replace(({value})[2:-2], '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"CASE WHEN starts_with({value}, '[') THEN {stripped} ELSE {value} END"


HOST_EXPR = lowered("regexp_extract(url, '://([^/:?#]*)', 1)")
IS_URL_STYLE = "regexp_matches(node_id, '^<https?://')"
UNIFORM_PROBABILITY_EXPR = (
    "'0.' || lpad(((200000000000000000000::HUGEINT + cnt) // (2 * cnt))::TEXT, 20, '0')"
)


def _json_type_expr(field: str) -> str:
    return f"""json_type(doc, '$."{field}"')"""


def _id(field: str) -> str:
    raw_id = f"(doc ->> '{field}')"
    return f"CASE WHEN regexp_full_match({raw_id}, '[+-]?[0-9]+') THEN TRY_CAST({raw_id} AS BIGINT) END"


def _is_invalid_list_expr(field: str) -> str:
    non_object_types = (
        f"""[t FOR t IN json_type(doc, '$."{field}"[*]') IF t <> 'OBJECT']"""
    )
    return f"({_json_type_expr(field)} <> 'ARRAY' OR len({non_object_types}) > 0)"


def _map_entries_expr(field: str) -> str:
    objects = f"""json_extract(doc, '$."{field}"[*]')"""
    return f"flatten([map_entries(TRY_CAST(o AS MAP(TEXT, TEXT))) FOR o IN {objects}])"


def _documents_cte(layout: str) -> str:
    return f"""{layout}_docs AS MATERIALIZED (
    SELECT *, CASE WHEN TRY(json_type(json_line)) = 'OBJECT' THEN json_line END::JSON AS doc
    FROM offer_lines_{layout})"""


def _field_fault_cases(layout: Layout) -> str:
    return f"""
        WHEN regexp_full_match(json_line, '{WHITESPACE_PATTERN}*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT list_has_all(json_keys(doc), {list_literal(layout.fields)}) THEN 'missing_field'
        WHEN 'NULL' IN ({", ".join(map(_json_type_expr, layout.never_null))}) THEN 'null_field'"""


def v1_lines(labels: Sequence[str] = DEFAULT_LABELS) -> str:
    """Build the CTEs that parse and validate v1 lines.

    ``v1_lines`` adds a ``fault`` column to every line. ``v1_good`` holds the valid lines, with
    one column per label.
    """
    entry_exprs = {
        label: f"[e FOR e IN entries IF e.key = '/{label}'][1]" for label in labels
    }
    columns = ", ".join(
        f"{strip_brackets(f'{entry}.value')} AS p_{label.lower()}"
        for label, entry in entry_exprs.items()
    )
    return f"""{_documents_cte("v1")},
v1_fields AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY line_no) AS position, doc ->> 'url' AS url,
        doc ->> 'nodeID' AS node_id, {_id("cluster_id")} AS cluster_id,
        {_map_entries_expr("identifiers")} || {_map_entries_expr("schema.org_properties")} AS entries
    FROM v1_docs),
v1_lines AS MATERIALIZED (
    SELECT *, CASE {_field_fault_cases(V1)}
        WHEN cluster_id IS NULL THEN 'bad_id'
        WHEN {_is_invalid_list_expr("identifiers")} OR {_is_invalid_list_expr("schema.org_properties")} THEN 'bad_list'
        WHEN len([f FOR f IN [{", ".join(entry_exprs.values())}]
                  IF f.key IS NOT NULL AND f.value IS NULL]) > 0 THEN 'null_value'
        END AS fault
    FROM v1_fields),
v1_good AS (SELECT *, {columns} FROM v1_lines WHERE fault IS NULL)"""


V1_LINES_CTE = v1_lines()

# Defines ``v2_lines`` (all lines, with a ``fault`` column), ``v2_good`` (valid lines) and
# ``v2_loaded`` (the first valid line per id).
V2_LINES_CTE = f"""{_documents_cte("v2")},
v2_fields AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY line_no) AS position,
        {_id("id")} AS id, {_id("cluster_id")} AS cluster_id,
        {", ".join(f"doc ->> '{name}' AS {name.lower()}" for name in V2_TEXT_FIELDS)},
        coalesce(len(json_keys(doc, 'keyValuePairs')), 0) AS n_pairs,
        CASE WHEN n_pairs > 0 THEN doc ->> 'keyValuePairs' END AS keyvaluepairs,
        {_map_entries_expr("identifiers")} AS entries
    FROM v2_docs),
v2_unpacked AS (
    SELECT *, flatten([[{{'id_type': e.key, 'id_val': piece}}
        FOR piece IN string_split(e.value[2:-2], ', ')] FOR e IN entries]) AS identifiers
    FROM v2_fields),
v2_lines AS MATERIALIZED (
    SELECT *, CASE {_field_fault_cases(V2)}
        WHEN id IS NULL OR cluster_id IS NULL THEN 'bad_id'
        WHEN {_is_invalid_list_expr("identifiers")} THEN 'bad_list'
        WHEN len([e FOR e IN entries IF e.value IS NULL]) > 0 THEN 'null_value'
        WHEN list_unique(identifiers) < len(identifiers) THEN 'repeated_identifier'
        END AS fault
    FROM v2_unpacked),
v2_good AS (SELECT * FROM v2_lines WHERE fault IS NULL),
v2_loaded AS (SELECT * FROM v2_good QUALIFY line_no = min(line_no) OVER (PARTITION BY id))"""


def stated(source: str, attrs: Iterable[str]) -> str:
    """Build the ``stated`` CTE, which unpivots non-null attributes into ``attr`` and ``val``."""
    selects = (
        f"SELECT *, '{attr}' AS attr, {attr} AS val FROM {source} WHERE {attr} IS NOT NULL"
        for attr in attrs
    )
    return f"stated AS ({' UNION ALL '.join(selects)})"


def numbered_values_cte(source: str, prefixes: Mapping[str, str]) -> str:
    """Build the ``stated`` CTE, plus CTEs for a merge's ``variables`` and ``numbered`` values."""
    prefix_cases = " ".join(
        f"WHEN '{attr}' THEN '{prefix}'" for attr, prefix in prefixes.items()
    )
    return f"""{stated(source, prefixes)},
vals AS (SELECT DISTINCT attr, cluster_id, val FROM stated),
variables AS (
    SELECT attr, cluster_id, count(*) AS cnt,
        row_number() OVER (PARTITION BY attr ORDER BY cluster_id) AS varnum,
        CASE attr {prefix_cases} END || varnum AS var
    FROM vals GROUP BY attr, cluster_id HAVING cnt > 1),
numbered AS (
    SELECT attr, cluster_id, val,
        row_number() OVER (PARTITION BY attr ORDER BY cluster_id, val) AS value_key,
        coalesce(cnt, 1) AS cnt, varnum, var,
        if(cnt > 1, row_number() OVER (PARTITION BY attr, cluster_id ORDER BY val), NULL) AS alt,
        var || '=' || alt AS assignment
    FROM vals LEFT JOIN variables USING (attr, cluster_id))"""


def merged(source: str, prefixes: Mapping[str, str]) -> str:
    """Extend :func:`numbered_values_cte` with a CTE of ``merged`` records."""
    joins = " ".join(
        f"LEFT JOIN (FROM numbered WHERE attr = '{attr}') {alias} USING (cluster_id)"
        for attr, alias in prefixes.items()
    )
    assignments = ", ".join(f"{alias}.assignment" for alias in prefixes.values())
    return f"""{numbered_values_cte(source, prefixes)},
merged AS (
    SELECT cluster_id, {", ".join(f"{alias}.val AS {attr}" for attr, alias in prefixes.items())},
        coalesce(nullif(concat_ws('&', {assignments}), ''), '1') AS sentence
    FROM (SELECT DISTINCT cluster_id FROM numbered) {joins})"""


NAME_AND_PRICE_PREFIXES = {"p_name": "pn", "p_price": "pp"}
MERGED_OFFERS_CTE = merged("offers", NAME_AND_PRICE_PREFIXES)

# ``supported`` counts the distinct offer keys for each name and price in a cluster.
VALUE_SUPPORT_CTE = f"""{MERGED_OFFERS_CTE},
supported AS (
    SELECT attr, cluster_id, val, count(DISTINCT offer_key) AS support FROM stated GROUP BY ALL)"""

# Splits the dictionary texts into segments (``pieces``) and parses them into ``definitions``.
DEFINITIONS_CTE = rf"""cut AS (
    SELECT *, regexp_split_to_array(vardef, ';{WHITESPACE_PATTERN}*') AS parts FROM dictionary_texts),
pieces AS (
    SELECT *, regexp_full_match(piece, '{ASSIGNMENT_PATTERN}:[0-9]+(\.[0-9]+)?') AS is_entry
    FROM (SELECT text_id, generate_subscripts(parts, 1) AS piece_no, dict_name, attr,
        unnest(parts) AS piece FROM cut)),
entries AS (
    SELECT *, split_part(piece, '=', 1) AS var, regexp_extract(piece, '=(\d+)', 1)::BIGINT AS alt,
        split_part(piece, ':', 2) AS written
    FROM pieces WHERE is_entry),
definitions AS (
    SELECT *, written::DOUBLE AS prob,
        count(*) OVER (PARTITION BY dict_name, var, alt) - 1 AS n_refused
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY dict_name, var, alt ORDER BY text_id, piece_no) = 1)"""

# ``sentences`` holds the distinct tagged rows and their ``assignments`` (null if unparseable).
SENTENCES_CTE = f"""sentences AS (
    SELECT dict_name, cluster_id, attr, val, sentence, count(*) AS n_rows,
        CASE WHEN regexp_full_match(sentence, '1|{ASSIGNMENT_PATTERN}( *& *{ASSIGNMENT_PATTERN})*')
            THEN list_distinct(regexp_extract_all(sentence, '{ASSIGNMENT_PATTERN}')) END AS assignments
    FROM tagged_values GROUP BY dict_name, cluster_id, attr, val, sentence)"""
IS_CONTRADICTORY = (
    "list_unique([split_part(a, '=', 1) FOR a IN assignments]) < len(assignments)"
)

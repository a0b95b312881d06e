"""DuckDB reference SQL for the landing, parsing and type casting queries. Tests compare their results against it."""

from tillhouse.functions.fields import CONVERTED_COLUMNS, NULL_TOKENS
from tillhouse.schema import FEED_COLUMNS, FEED_TYPES, MONEY

FEED_COLUMNS_SQL = ", ".join(FEED_COLUMNS)
NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+(\.0+)?",
    "int": r"[+-]?[0-9]+(\.0+)?",
    MONEY: r"[+-]?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _nullify_tokens(name: str) -> str:
    return f"CASE WHEN {name} NOT IN ({NULL_TOKENS_SQL}) THEN {name} END"


def _matches_type_pattern(name: str) -> str:
    return f"regexp_full_match(trim({name}, ' '), '{_TYPE_PATTERNS[FEED_TYPES[name]]}')"


def _cast_field(name: str) -> str:
    dtype = FEED_TYPES[name]
    if dtype == "string":
        return _nullify_tokens(name)
    min_year_check = f"AND trim({name}, ' ') >= '0001'" if dtype == "date" else ""
    return f"CASE WHEN {_matches_type_pattern(name)} {min_year_check} THEN try_cast(trim({name}, ' ') AS {dtype}) END"


def _is_malformed(name: str) -> str:
    return f"({_nullify_tokens(name)} IS NOT NULL AND {_cast_field(name)} IS NULL)"


def _month_first_to_iso(name: str) -> str:
    parts = f"string_split(trim({name}, ' '), '/')"
    return f"""CASE WHEN regexp_full_match(trim({name}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN concat_ws('-', {parts}[3], lpad({parts}[1], 2, '0'), lpad({parts}[2], 2, '0')) ELSE {name} END"""


_TYPED_COLUMNS = ", ".join(f"{_cast_field(name)} AS {name}" for name in FEED_COLUMNS)
_ANY_MALFORMED = "(" + " OR ".join(map(_is_malformed, CONVERTED_COLUMNS)) + ")"
_FIELDS_BY_NAME = ", ".join(
    f"max(nullif(value, '')) FILTER (name = '{name}') AS {name}"
    for name in FEED_COLUMNS
)

# CTEs for each response's header and the text records of parseable responses.
# A token is a field plus its trailing delimiter. An unclosed quote consumes the rest of the body.
PARSED_DELIVERIES = rf"""
answered AS (
    SELECT response_id, regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', '') || e'\r\n' AS body
    FROM feed_responses WHERE http_status < 400),
tokens AS (
    SELECT response_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (SELECT response_id, regexp_extract_all(body,
            '(?s)"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?[,\n]|".*|[^,\n]*[,\n]') AS tokens FROM answered)),
placed AS (
    SELECT *, count(*) FILTER (ends_with(token, e'\n')) OVER (
        PARTITION BY response_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens),
kept AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        row_number() OVER (PARTITION BY response_id, line_no ORDER BY token_no) AS field_no
    FROM placed QUALIFY field_no > 1 OR token NOT IN (e'\n', e'\r\n')),
fields AS (
    SELECT response_id, field_no,
        (dense_rank() OVER (PARTITION BY response_id ORDER BY line_no) - 1)::INT AS record_no,
        regexp_full_match(token, '"(?:[^"]|"")*') AS left_open,
        replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"', '') AS value
    FROM kept),
header AS (
    SELECT response_id, field_no, trim(value, e' \t') AS written FROM fields WHERE record_no = 0
    QUALIFY NOT bool_or(left_open) OVER (PARTITION BY response_id)),
wanted AS (SELECT * FROM unnest({list(FEED_COLUMNS)}) WITH ORDINALITY AS wanted(name, name_no)),
candidates AS (
    SELECT response_id, field_no, name FROM header JOIN wanted ON lower(written) = name
    QUALIFY written = name OR NOT bool_or(written = name) OVER (PARTITION BY response_id, name)),
bindings AS (
    SELECT a.response_id, w.name, w.name_no,
        (SELECT count(*) FROM candidates c WHERE c.response_id = a.response_id AND c.name = w.name) AS n
    FROM answered a, wanted w),
readable AS (
    SELECT response_id FROM bindings GROUP BY ALL HAVING bool_and(n = 1)
    INTERSECT
    SELECT response_id FROM fields GROUP BY ALL
    HAVING NOT bool_or(left_open) AND max(field_no) = max(field_no) FILTER (record_no = 0)),
parsed AS (
    SELECT response_id, record_no, {_FIELDS_BY_NAME}
    FROM fields JOIN readable USING (response_id) LEFT JOIN candidates USING (response_id, field_no)
    WHERE record_no > 0 GROUP BY ALL)"""

# CTEs for each response's outcome at this stage and the typed records of valid responses.
TYPED_DELIVERIES = f"""{PARSED_DELIVERIES},
outcomes AS (
    SELECT response_id, fetched_at, CASE
        WHEN response_id NOT IN (SELECT response_id FROM answered) THEN 'failed'
        WHEN response_id NOT IN (FROM readable) THEN 'unreadable'
        WHEN response_id IN (SELECT response_id FROM parsed WHERE {_ANY_MALFORMED}) THEN 'malformed'
        ELSE 'loaded' END AS outcome
    FROM feed_responses),
delivered AS (
    SELECT response_id, fetched_at, {_TYPED_COLUMNS} FROM parsed JOIN outcomes USING (response_id) WHERE outcome = 'loaded')"""

RUN_OUTCOMES = """
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY url, scheduled_at ORDER BY fetched_at, response_id)::INT AS try_no
    FROM feed_responses QUALIFY try_no <= 2),
landed AS (
    SELECT * FROM tries WHERE http_status < 400 QUALIFY try_no = min(try_no) OVER (PARTITION BY url, scheduled_at))
SELECT url, scheduled_at, 'landed' AS outcome, try_no AS attempts, response_id,
    strlen(coalesce(body, '')) AS body_bytes, sha256(coalesce(body, '')) AS body_sha256
FROM landed
UNION ALL
SELECT url, scheduled_at, 'failed', max(try_no), NULL, NULL, NULL
FROM tries ANTI JOIN landed USING (url, scheduled_at) GROUP BY url, scheduled_at
"""

HEADER_CHECKS = f"""
WITH {PARSED_DELIVERIES}
SELECT response_id,
    (SELECT count(*) FROM header h WHERE h.response_id = b.response_id)::INT AS n_names,
    coalesce(string_agg(name, ',' ORDER BY name_no) FILTER (n = 0), '') AS missing_columns,
    coalesce(string_agg(name, ',' ORDER BY name_no) FILTER (n > 1), '') AS ambiguous_columns,
    (SELECT count(*) FROM header h ANTI JOIN candidates USING (response_id, field_no)
        WHERE h.response_id = b.response_id)::INT AS n_extra,
    bool_and(n = 1) AS accepted
FROM bindings b GROUP BY response_id
"""

PARSED_RECORDS = f"WITH {PARSED_DELIVERIES} SELECT * FROM parsed"

NULLIFIED_RECORDS = f"""
SELECT row_id, {", ".join(f"{_nullify_tokens(name)} AS {name}" for name in FEED_COLUMNS)},
    len([field FOR field IN [{FEED_COLUMNS_SQL}] IF field IN ({NULL_TOKENS_SQL})])::INT AS n_blanked
FROM feed_text
"""

MALFORMED_FIELDS = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS column_name, {name} AS raw_value,
        CASE WHEN {_matches_type_pattern(name)} THEN 'range' ELSE 'form' END AS reason
    FROM feed_text WHERE {_is_malformed(name)}""" for name in CONVERTED_COLUMNS
)

# Customers from records with a malformed field. The customer ID is cast; the other fields keep their raw values.
REJECTED_CUSTOMERS = f"""
SELECT {_cast_field("client_id")} AS client_id, nom_client, email, ville, pays, genre
FROM (FROM feed_text WHERE {_ANY_MALFORMED})"""

TYPED_RECORDS = f"SELECT row_id, {_TYPED_COLUMNS}, received_at AS datetime_ingestion FROM feed_text WHERE NOT {_ANY_MALFORMED}"

MONTH_FIRST_RECORDS = f"""
WITH rewritten AS (
    SELECT * REPLACE ({_month_first_to_iso("date_commande")} AS date_commande,
                      {_month_first_to_iso("date_paiement")} AS date_paiement),
        {_ANY_MALFORMED} AS rescued
    FROM feed_text),
typed AS (SELECT row_id, {_TYPED_COLUMNS}, rescued, rewritten.pays = 'NA' AS namibia FROM rewritten WHERE NOT {_ANY_MALFORMED})
SELECT * EXCLUDE (namibia) REPLACE (CASE WHEN namibia THEN 'NA' ELSE pays END AS pays) FROM typed
"""

"""Reference DuckDB SQL for the load queries, used by the tests to compute expected results."""

from collections.abc import Callable, Iterable

from tillhouse.schema import (
    CUSTOMERS,
    ENTITIES,
    KEYED_ENTITIES,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.sources.sql import FEED_COLUMNS_SQL, REJECTED_CUSTOMERS, TYPED_DELIVERIES


def columns(entity: Entity) -> str:
    return ", ".join(entity.columns)


def union_per_entity(
    entities: Iterable[Entity], build_query: Callable[[Entity], str]
) -> str:
    return " UNION ALL BY NAME ".join(f"({build_query(entity)})" for entity in entities)


def first_seen(entity: Entity) -> str:
    """Build a query over ``history`` for the entity's earliest row per key, or all rows for order lines."""
    row_number = f"row_number() OVER (PARTITION BY {entity.key} ORDER BY datetime_ingestion, commande_id, {columns(entity)})"
    base_query = f"SELECT {columns(entity)} FROM history WHERE {entity.key} IS NOT NULL"
    return f"{base_query} QUALIFY {row_number} = 1" if entity.unique else base_query


def sales_per_customer(customers_sql: str, orders_sql: str) -> str:
    return f"""
    SELECT c.client_id, c.nom_client, count(o.commande_id) AS totale_commandes, sum(o.montant_total) AS totale_ventes
    FROM ({customers_sql}) c LEFT JOIN ({orders_sql}) o USING (client_id) GROUP BY ALL"""


def sales_per_product(products_sql: str, lines_sql: str) -> str:
    return f"""
    SELECT p.produit_id, p.nom_produit, sum(l.quantite)::BIGINT AS totale_quantite_par_produit,
        sum(l.sous_total) AS totale_revenue, count(DISTINCT l.commande_id) AS nombre_commande
    FROM ({products_sql}) p LEFT JOIN ({lines_sql}) l USING (produit_id) GROUP BY ALL"""


def _union_entity_tables(build_query: Callable[[Entity], str]) -> str:
    union_sql = union_per_entity(
        ENTITIES,
        lambda entity: f"SELECT '{entity.name}' AS table_name, * FROM ({build_query(entity)})",
    )
    return f"SELECT table_name, {FEED_COLUMNS_SQL} FROM ({union_sql})"


def _new_rows(entity: Entity) -> str:
    return f"SELECT * FROM ({first_seen(entity)}) ANTI JOIN refined_{entity.name} USING ({entity.key})"


def _rows_after_load(entity: Entity) -> str:
    return f"SELECT * FROM refined_{entity.name} UNION ALL {_new_rows(entity)}"


def _export_rows(entity: Entity) -> str:
    return f"SELECT DISTINCT {columns(entity)} FROM chosen"


def snapshots_with_key_violations(relation: str, snapshot_col: str) -> str:
    return union_per_entity(
        KEYED_ENTITIES,
        lambda entity: f"""SELECT {snapshot_col} FROM (SELECT DISTINCT {snapshot_col}, {columns(entity)} FROM {relation})
            GROUP BY ALL HAVING count(*) > count(DISTINCT {entity.key})""",
    )


def _entity_rows(relation: str, snapshot_col: str) -> str:
    return union_per_entity(
        ENTITIES,
        lambda entity: f"SELECT DISTINCT {snapshot_col}, '{entity.name}' AS entity, {columns(entity)} FROM {relation}",
    )


def _with_action(report_sql: str, dimension: Entity, fact: Entity) -> str:
    key = dimension.key
    return f"""
    WITH {_HISTORY_AFTER_LOAD}
    SELECT *, CASE WHEN {key} IN (SELECT {key} FROM ({_new_rows(dimension)})) THEN 'inserted'
        WHEN {key} IN (SELECT {key} FROM ({_new_rows(fact)})) THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({report_sql})"""


_HISTORY_AFTER_LOAD = """
history AS (
    SELECT * FROM raw_ecom_db
    UNION ALL
    SELECT * FROM feed_batches ANTI JOIN raw_ecom_db USING (commande_id) WHERE commande_id IS NOT NULL
    QUALIFY received_at = min(received_at) OVER (PARTITION BY commande_id))"""

_CONTROL_TOTALS = """
count(*) FILTER (entity = 'clients') AS n_clients, count(*) FILTER (entity = 'commandes') AS n_commandes,
count(*) FILTER (entity = 'details_commandes') AS n_details, count(*) FILTER (entity = 'produits') AS n_produits,
count(*) FILTER (entity = 'paiements') AS n_paiements,
sum(montant_total) AS totale_ventes, sum(sous_total) AS totale_revenue"""

_LATEST_VALID_EXPORT = f"""
chosen AS (
    SELECT * FROM feed_snapshots WHERE exported_at NOT IN ({snapshots_with_key_violations("feed_snapshots", "exported_at")})
    QUALIFY exported_at = max(exported_at) OVER ())"""

# The raw history and the five refined tables derived from it. Requires a relation named history.
RAW_AND_REFINED_TABLES = f"SELECT 'ecom_db' AS table_name, * FROM history UNION ALL BY NAME {_union_entity_tables(first_seen)}"

WAREHOUSE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, column_name, (row_number() OVER ())::INT AS column_no,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
        (SELECT count(*) FROM {layer}_{name}) AS table_rows
    FROM (DESCRIBE {layer}_{name})"""
    for layer, name in [
        ("raw", "ecom_db"),
        *(("refined", entity.name) for entity in ENTITIES),
    ]
)

RAW_AFTER_LOAD = f"WITH {_HISTORY_AFTER_LOAD} SELECT * FROM history"

REFINED_AFTER_LOAD = (
    f"WITH {_HISTORY_AFTER_LOAD} {_union_entity_tables(_rows_after_load)}"
)

NEW_REFINED_ROWS = (
    f"WITH history AS (FROM raw_ecom_db) {_union_entity_tables(_new_rows)}"
)

BATCH_METRICS = """
WITH judged AS (
    SELECT received_at, commande_id, commande_id IS NOT NULL AND (
        received_at > min(received_at) OVER (PARTITION BY commande_id)
        OR EXISTS (FROM raw_ecom_db r WHERE r.commande_id = f.commande_id)) AS known
    FROM feed_batches f)
SELECT received_at, count(*) AS offered_rows, count(*) - count(commande_id) AS null_key_rows,
    count(*) FILTER (known) AS skipped_rows, count(commande_id) FILTER (NOT known) AS added_rows,
    count(DISTINCT commande_id) FILTER (known) AS skipped_orders,
    count(DISTINCT commande_id) FILTER (NOT known) AS added_orders
FROM judged GROUP BY ALL
"""

TABLES_FROM_DELIVERIES = f"""
WITH {TYPED_DELIVERIES},
history AS (
    SELECT {FEED_COLUMNS_SQL}, fetched_at AS datetime_ingestion FROM delivered WHERE commande_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY commande_id ORDER BY fetched_at, response_id) = 1)
{RAW_AND_REFINED_TABLES}
"""

SNAPSHOT_RUNS = f"""
WITH {TYPED_DELIVERIES},
verdicts AS (
    SELECT response_id, fetched_at,
        CASE WHEN response_id IN ({snapshots_with_key_violations("delivered", "response_id")})
            THEN 'bad_key' ELSE outcome END AS outcome
    FROM outcomes),
entity_rows AS ({_entity_rows("delivered", "response_id")}),
totals AS (
    SELECT response_id, {_CONTROL_TOTALS}
    FROM verdicts LEFT JOIN entity_rows USING (response_id) WHERE outcome = 'loaded' GROUP BY ALL)
SELECT response_id, outcome, totals.* EXCLUDE (response_id),
    outcome = 'loaded' AND row_number() OVER (PARTITION BY outcome ORDER BY fetched_at DESC, response_id DESC) = 1
        AS is_current
FROM verdicts LEFT JOIN totals USING (response_id)
"""

_KEY_VIOLATIONS = union_per_entity(
    KEYED_ENTITIES,
    lambda entity: f"""SELECT exported_at, if({entity.key} IS NULL, 'null', 'repeated') || ' {entity.key}' AS fault
    FROM (SELECT DISTINCT exported_at, {columns(entity)} FROM feed_snapshots)
    GROUP BY exported_at, {entity.key} HAVING {entity.key} IS NULL OR count(*) > 1""",
)
EXPORT_AUDIT_RESULTS = f"""
WITH rejected AS (
    SELECT exported_at, 'bad_key' AS outcome, string_agg(DISTINCT fault, ', ' ORDER BY fault) AS reason
    FROM ({_KEY_VIOLATIONS}) GROUP BY exported_at)
FROM rejected
UNION ALL BY NAME
SELECT exported_at, 'loaded' AS outcome, {_CONTROL_TOTALS}
FROM ({_entity_rows("feed_snapshots", "exported_at")}) ANTI JOIN rejected USING (exported_at) GROUP BY exported_at
"""

SNAPSHOT_TABLES = f"WITH {_LATEST_VALID_EXPORT} {_union_entity_tables(_export_rows)}"

SNAPSHOT_SALES = f"WITH {_LATEST_VALID_EXPORT} {sales_per_customer(_export_rows(CUSTOMERS), _export_rows(ORDERS))}"

SNAPSHOT_PRODUCTS = f"WITH {_LATEST_VALID_EXPORT} {sales_per_product(_export_rows(PRODUCTS), _export_rows(LINES))}"

_VALIDATED_ENTITY_ROWS = union_per_entity(
    ENTITIES,
    lambda entity: f"""SELECT '{entity.name}' AS table_name, *,
        {entity.unique} AND ({entity.key} IS NULL OR count(*) OVER (PARTITION BY {entity.key}) > 1) AS quarantined
    FROM ({_export_rows(entity)})""",
)
SNAPSHOT_WITH_QUARANTINE = f"""
WITH chosen AS (FROM feed_snapshots QUALIFY exported_at = max(exported_at) OVER ())
SELECT table_name, quarantined, {FEED_COLUMNS_SQL} FROM ({_VALIDATED_ENTITY_ROWS})
"""

_KEY_STATES = union_per_entity(
    KEYED_ENTITIES,
    lambda entity: f"""SELECT exported_at, '{entity.name}' AS table_name, {entity.key} AS key_value,
        list_sort(list(DISTINCT json_array({columns(entity)})::VARCHAR)) AS state
    FROM feed_snapshots WHERE {entity.key} IS NOT NULL GROUP BY ALL""",
)
EXPORT_CHANGES = f"""
WITH states AS ({_KEY_STATES}),
steps AS (
    SELECT exported_at AS later_at, lag(exported_at) OVER (ORDER BY exported_at) AS earlier_at
    FROM (SELECT DISTINCT exported_at FROM feed_snapshots) QUALIFY earlier_at IS NOT NULL),
earlier AS (SELECT later_at, table_name, key_value, state FROM states JOIN steps ON exported_at = earlier_at),
later AS (SELECT later_at, table_name, key_value, state FROM states JOIN steps ON exported_at = later_at)
SELECT later_at AS exported_at, table_name, key_value,
    CASE WHEN earlier.state IS NULL THEN 'added' WHEN later.state IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type
FROM earlier FULL JOIN later USING (later_at, table_name, key_value)
WHERE earlier.state IS DISTINCT FROM later.state
"""

REBUILT_TABLES = (
    f"WITH chosen AS (FROM raw_ecom_db) {_union_entity_tables(_export_rows)}"
)

SORTED_ORDERS = f"""
SELECT row_number() OVER (ORDER BY {columns(ORDERS)}) AS row_no, *
FROM (SELECT DISTINCT {columns(ORDERS)} FROM raw_ecom_db)
"""

CUSTOMER_VERSIONS = f"""
WITH states AS (
    SELECT {columns(CUSTOMERS)}, datetime_ingestion AS valid_from, [nom_client, email, ville, pays, genre] AS state
    FROM raw_ecom_db WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, datetime_ingestion ORDER BY {columns(CUSTOMERS)}) = 1),
changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_id ORDER BY valid_from))
SELECT client_id, (row_number() OVER in_time)::INT AS version_no, nom_client, email, ville, pays, genre,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY client_id ORDER BY valid_from)
"""

MONTHLY_CONTROL_TOTALS = """
SELECT date_trunc('month', datetime_ingestion)::DATE AS ingestion_month, count(*) AS n_rows,
    count(DISTINCT datetime_ingestion) AS n_batches, count(DISTINCT commande_id) AS n_orders,
    sum(sous_total) AS line_total, min(datetime_ingestion) AS first_ingestion, max(datetime_ingestion) AS last_ingestion
FROM raw_ecom_db GROUP BY ALL
"""

MERGED_ORDERS = f"""
WITH newest AS (
    SELECT {columns(ORDERS)} FROM feed_batches WHERE commande_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commande_id ORDER BY received_at DESC, {columns(ORDERS)}) = 1),
changes AS (FROM newest EXCEPT FROM refined_commandes)
SELECT *, CASE WHEN commande_id IN (SELECT commande_id FROM refined_commandes) THEN 'updated' ELSE 'inserted' END
    AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM refined_commandes ANTI JOIN changes USING (commande_id)
"""

MERGED_PRODUCTS = """
WITH latest AS (
    SELECT produit_id, max(received_at) AS last_seen,
        first(nom_produit ORDER BY received_at DESC, nom_produit) FILTER (nom_produit IS NOT NULL) AS name,
        first(prix_unitaire ORDER BY received_at DESC, prix_unitaire) FILTER (prix_unitaire IS NOT NULL) AS price,
        first(stock ORDER BY received_at DESC, stock) FILTER (stock IS NOT NULL) AS units
    FROM feed_batches WHERE produit_id IS NOT NULL GROUP BY ALL)
SELECT produit_id, coalesce(name, s.nom_produit) AS nom_produit, coalesce(price, s.prix_unitaire) AS prix_unitaire,
    coalesce(units, s.stock) AS stock, last_seen,
    CASE WHEN s.produit_id IS NULL THEN 'inserted'
        WHEN (name IS NOT NULL AND name IS DISTINCT FROM s.nom_produit)
            OR (price IS NOT NULL AND price IS DISTINCT FROM s.prix_unitaire)
            OR (units IS NOT NULL AND units IS DISTINCT FROM s.stock) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM refined_produits s FULL JOIN latest USING (produit_id)
"""

UNSEEN_ROWS = f"""
SELECT {FEED_COLUMNS_SQL}, received_at AS datetime_ingestion,
    EXISTS (FROM raw_ecom_db r WHERE r.commande_id = f.commande_id)
        OR EXISTS (FROM feed_batches e WHERE e.commande_id = f.commande_id AND e.received_at < f.received_at) AS is_late
FROM feed_batches f
WHERE commande_id IS NOT NULL AND NOT EXISTS (
    FROM raw_ecom_db r WHERE r.commande_id = f.commande_id
        AND r.produit_id IS NOT DISTINCT FROM f.produit_id AND r.paiement_id IS NOT DISTINCT FROM f.paiement_id)
QUALIFY received_at = min(received_at) OVER (PARTITION BY commande_id, produit_id, paiement_id)
"""

REFRESHED_SALES = _with_action(
    sales_per_customer(_rows_after_load(CUSTOMERS), _rows_after_load(ORDERS)),
    CUSTOMERS,
    ORDERS,
)

REFRESHED_PRODUCTS = _with_action(
    sales_per_product(_rows_after_load(PRODUCTS), _rows_after_load(LINES)),
    PRODUCTS,
    LINES,
)


def _first_version(entity: Entity) -> str:
    return f"""SELECT {columns(entity)} FROM raw_ecom_db WHERE {entity.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY {columns(entity)}) = 1"""


REBUILT_REPORTS = f"""
SELECT 'sales_summary' AS table_name, client_id AS key_value, nom_client AS name, totale_commandes AS n_orders,
    NULL::BIGINT AS units, totale_ventes AS amount
FROM ({sales_per_customer(_first_version(CUSTOMERS), _first_version(ORDERS))})
UNION ALL
SELECT 'product_performance', produit_id, nom_produit, nombre_commande, totale_quantite_par_produit, totale_revenue
FROM ({sales_per_product(_first_version(PRODUCTS), f"SELECT DISTINCT {columns(LINES)} FROM raw_ecom_db")})
"""


def _rows_after_rollback(entity: Entity) -> str:
    key = entity.key
    is_affected = (
        "arg_min(withdrawn, datetime_ingestion)"
        if entity.unique
        else "bool_or(withdrawn)"
    )
    affected_keys_sql = f"""SELECT {key} FROM judged SEMI JOIN refined_{entity.name} USING ({key})
        GROUP BY {key} HAVING {is_affected}"""
    return f"""SELECT * FROM refined_{entity.name} ANTI JOIN ({affected_keys_sql}) USING ({key})
    UNION ALL SELECT * FROM ({first_seen(entity)}) SEMI JOIN ({affected_keys_sql}) USING ({key})"""


TABLES_AFTER_ROLLBACK = f"""
WITH judged AS (
    SELECT *, datetime_ingestion >= '2025-03-03' AND datetime_ingestion < '2025-03-10' AS withdrawn FROM raw_ecom_db),
history AS (SELECT * EXCLUDE (withdrawn) FROM judged WHERE NOT withdrawn)
SELECT 'ecom_db' AS table_name, * FROM history UNION ALL BY NAME {_union_entity_tables(_rows_after_rollback)}
"""

CUSTOMERS_AFTER_ERASURE = f"""
WITH stored AS (
    SELECT 'ecom_db' AS table_name, {columns(CUSTOMERS)}, sous_total::DECIMAL(38, 2) AS amount FROM raw_ecom_db
    UNION ALL BY NAME SELECT 'clients' AS table_name, * FROM refined_clients
    UNION ALL BY NAME SELECT 'sales_summary' AS table_name, client_id, nom_client, totale_ventes AS amount
        FROM ({sales_per_customer("FROM refined_clients", "FROM refined_commandes")})
    UNION ALL BY NAME SELECT DISTINCT 'snapshot' AS table_name, {columns(CUSTOMERS)} FROM feed_snapshots
        WHERE exported_at = (SELECT max(exported_at) FROM feed_snapshots)
    UNION ALL BY NAME SELECT 'quarantine' AS table_name, * FROM ({REJECTED_CUSTOMERS})),
named AS (SELECT *, EXISTS (FROM erasure_requests r WHERE r.client_id = s.client_id) AS asked FROM stored s),
judged AS (
    SELECT *, asked OR client_id IS NULL
        AND EXISTS (FROM named o WHERE o.asked AND o.email = n.email AND contains(o.email, '@')) AS erased
    FROM named n)
SELECT table_name, client_id, if(erased, NULL, nom_client) AS nom_client, if(erased, NULL, email) AS email,
    if(erased, NULL, ville) AS ville, pays, if(erased, NULL, genre) AS genre, amount, erased
FROM judged
"""

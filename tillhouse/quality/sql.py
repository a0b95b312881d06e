"""DuckDB reference queries that define the expected output of the data quality checks in tests."""

from tillhouse.plans.sql import columns, union_per_entity
from tillhouse.schema import CUSTOMERS, ENTITIES, FEED_COLUMNS, KEYED_ENTITIES, LINES
from tillhouse.sources.sql import PARSED_DELIVERIES, NULL_TOKENS_SQL

KEY_VIOLATIONS = union_per_entity(
    KEYED_ENTITIES,
    lambda entity: f"""
    SELECT exported_at, '{entity.name}' AS table_name, {entity.key} AS key_value,
        CASE WHEN {entity.key} IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
        count(DISTINCT ({columns(entity)})) AS n_versions, count(*) AS n_rows
    FROM feed_snapshots GROUP BY exported_at, {entity.key} HAVING {entity.key} IS NULL OR n_versions > 1""",
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS missing_id, count(*) AS n_rows
    FROM refined_{table} ANTI JOIN refined_{parent_table} USING ({key}) GROUP BY {key}"""
    for table, key, parent_table in [
        ("commandes", "client_id", "clients"),
        ("details_commandes", "commande_id", "commandes"),
        ("details_commandes", "produit_id", "produits"),
        ("paiements", "commande_id", "commandes"),
    ]
)

STRICT_OUTCOMES = " UNION ALL ".join(
    f"""SELECT received_at, '{name}' AS table_name, sum(n)::BIGINT AS offered_rows,
        coalesce(sum(n) FILTER (passes), 0)::BIGINT AS passed_rows,
        count(*) FILTER ({unique} AND passes AND (value IS NULL OR n > 1)) AS offending_keys,
        offending_keys > 0 AS would_fail
    FROM (SELECT *, value NOT IN (SELECT {key} FROM {layer}_{name}) AS passes
        FROM (SELECT received_at, {key} AS value, count(*) AS n FROM feed_batches GROUP BY ALL))
    GROUP BY received_at"""
    for layer, name, key, unique in [
        ("raw", "ecom_db", "commande_id", True),
        *(("refined", entity.name, entity.key, entity.unique) for entity in ENTITIES),
    ]
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(field) AS n_null, count(field) - count(value) AS n_tokens,
        count(value) AS n_values, count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length,
        first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
    FROM (SELECT *, count(value) OVER (PARTITION BY value) AS n
        FROM (SELECT {name} AS field, CASE WHEN {name} NOT IN ({NULL_TOKENS_SQL}) THEN {name} END AS value FROM feed_text))"""
    for name in FEED_COLUMNS
)

SCHEMA_DRIFT = f"""
WITH {PARSED_DELIVERIES},
layouts AS (
    SELECT *, lag(written) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS previous
    FROM (SELECT response_id, list(written ORDER BY field_no) AS written FROM header GROUP BY ALL)
        JOIN feed_responses USING (response_id))
SELECT url, fetched_at, response_id,
    array_to_string(list_sort(list_distinct([name FOR name IN written IF name NOT IN previous])), ',') AS added_names,
    array_to_string(list_sort(list_distinct([name FOR name IN previous IF name NOT IN written])), ',') AS removed_names
FROM layouts WHERE written <> previous
"""

ARRIVAL_LAGS = """
WITH per_order AS (
    SELECT min(datetime_ingestion)::DATE AS ingestion_day, (ingestion_day - min(date_commande))::INT AS lag
    FROM raw_ecom_db WHERE commande_id IS NOT NULL GROUP BY commande_id)
SELECT ingestion_day, count(*) AS n_orders, count(*) - count(lag) AS undated_orders,
    count(*) FILTER (lag < 0) AS future_orders, count(*) FILTER (lag > 7) AS late_orders,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag, max(lag) AS max_lag
FROM per_order GROUP BY ALL
"""

SKIPPED_RESENDS = """
WITH judged AS (
    SELECT *, received_at > min(received_at) OVER (PARTITION BY commande_id)
        OR EXISTS (FROM raw_ecom_db r WHERE r.commande_id = f.commande_id) AS skipped
    FROM feed_batches f WHERE commande_id IS NOT NULL),
kept AS (FROM raw_ecom_db UNION ALL SELECT * EXCLUDE (skipped) FROM judged WHERE NOT skipped),
compared AS (
    SELECT *,
        EXISTS (FROM kept k WHERE k.commande_id = s.commande_id AND k.client_id IS NOT DISTINCT FROM s.client_id
            AND k.date_commande IS NOT DISTINCT FROM s.date_commande AND k.statut IS NOT DISTINCT FROM s.statut
            AND k.montant_total IS NOT DISTINCT FROM s.montant_total) AS known_values,
        EXISTS (FROM kept k WHERE k.commande_id = s.commande_id AND k.produit_id = s.produit_id) AS known_product,
        EXISTS (FROM kept k WHERE k.commande_id = s.commande_id AND k.paiement_id = s.paiement_id) AS known_payment
    FROM judged s WHERE skipped)
SELECT commande_id, received_at, count(*) AS skipped_rows, NOT bool_and(known_values) AS order_changed,
    count(DISTINCT produit_id) FILTER (NOT known_product) AS new_products,
    count(DISTINCT paiement_id) FILTER (NOT known_payment) AS new_payments
FROM compared GROUP BY ALL
"""

STALE_CUSTOMER_VALUES = f"""
WITH latest AS (
    FROM raw_ecom_db
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY datetime_ingestion DESC, {columns(CUSTOMERS)}) = 1)
""" + " UNION ALL ".join(
    f"""SELECT client_id, '{name}' AS column_name, s.{name} AS stored_value, l.{name} AS latest_value,
        datetime_ingestion AS seen_at
    FROM refined_clients s JOIN latest l USING (client_id) WHERE s.{name} IS DISTINCT FROM l.{name}"""
    for name in CUSTOMERS.attributes
)

REBUILD_COMPARISON = union_per_entity(
    ENTITIES,
    lambda entity: f"""
    WITH kept AS (FROM refined_{entity.name}), rebuilt AS (SELECT DISTINCT {columns(entity)} FROM raw_ecom_db)
    SELECT '{entity.name}' AS table_name,
        (SELECT count(*) FROM kept) AS stored_rows, (SELECT count(*) FROM rebuilt) AS rebuilt_rows,
        (SELECT count(*) FROM (FROM kept INTERSECT FROM rebuilt)) AS in_both,
        (SELECT count(*) FROM (FROM kept EXCEPT FROM rebuilt)) AS only_stored,
        (SELECT count(*) FROM (FROM rebuilt EXCEPT FROM kept)) AS only_rebuilt""",
)

_NUMBERED_COPIES = f"""
copies AS (SELECT *, row_number() OVER (PARTITION BY {columns(LINES)}) AS copy_no FROM refined_details_commandes)"""

RECONCILED_TOTALS = f"""
WITH {_NUMBERED_COPIES}
SELECT commande_id, montant_total, count(copy_no) AS n_lines, sum(sous_total) AS lines_total,
    sum(sous_total) FILTER (copy_no = 1) AS distinct_total,
    count(*) FILTER (sous_total <> quantite * prix_unitaire::DECIMAL(24, 2)) AS mispriced_lines,
    CASE WHEN n_lines = 0 THEN 'no_lines'
        WHEN montant_total IS NULL OR count(sous_total) < n_lines THEN 'unknown'
        WHEN lines_total = montant_total THEN 'match'
        WHEN distinct_total = montant_total THEN 'repeated_lines' ELSE 'mismatch' END AS verdict
FROM refined_commandes LEFT JOIN copies USING (commande_id) GROUP BY commande_id, montant_total
"""

RECONCILED_PAYMENTS = """
WITH matched AS (
    SELECT *, lower(trim(statut_paiement, ' ')) = 'paid' AS paid, lower(trim(statut, ' ')) = 'cancelled' AS cancelled
    FROM refined_commandes LEFT JOIN refined_paiements USING (commande_id))
SELECT commande_id, montant_total, count(paiement_id) AS n_payments, count(*) FILTER (paid) AS n_paid,
    min(date_paiement) FILTER (paid) AS first_paid_on, (first_paid_on - date_commande)::INT AS days_to_pay,
    CASE WHEN n_paid > 1 THEN 'paid_twice' WHEN n_paid = 1 AND cancelled THEN 'paid_but_cancelled'
        WHEN n_paid = 1 THEN 'paid' WHEN cancelled THEN 'cancelled' ELSE 'unpaid' END AS verdict
FROM matched GROUP BY commande_id, montant_total, date_commande, cancelled
"""

DUPLICATE_SURPLUS = f"""
WITH {_NUMBERED_COPIES}
SELECT produit_id, count(*) AS n_lines, count(*) FILTER (copy_no > 1) AS surplus_lines,
    count(DISTINCT commande_id) FILTER (copy_no > 1) AS affected_orders,
    (sum(quantite) FILTER (copy_no > 1))::BIGINT AS surplus_units,
    sum(sous_total) FILTER (copy_no > 1) AS surplus_revenue, sum(sous_total) FILTER (copy_no = 1) AS distinct_revenue
FROM copies WHERE produit_id IS NOT NULL GROUP BY produit_id HAVING surplus_lines > 0
"""

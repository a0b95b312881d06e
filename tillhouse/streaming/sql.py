"""DuckDB reference queries for the final output of the streaming jobs, used as expected results in tests."""

from tillhouse.plans.sql import (
    RAW_AFTER_LOAD,
    RAW_AND_REFINED_TABLES,
    first_seen,
    sales_per_customer,
    sales_per_product,
)
from tillhouse.schema import CUSTOMERS, LINES, ORDERS, PRODUCTS
from tillhouse.sources.sql import FEED_COLUMNS_SQL, TYPED_DELIVERIES

_HISTORY = f"""
history AS (
    SELECT {FEED_COLUMNS_SQL}, received_at AS datetime_ingestion FROM feed_batches WHERE commande_id IS NOT NULL
    QUALIFY received_at = min(received_at) OVER (PARTITION BY commande_id))"""

TABLES_FROM_BATCHES = f"WITH {_HISTORY} {RAW_AND_REFINED_TABLES}"

ROWS_PER_ORDER = f"""
SELECT commande_id, NOT EXISTS (FROM raw_ecom_db r WHERE r.commande_id = h.commande_id) AS from_stream,
    min(datetime_ingestion) AS first_ingestion, count(*) AS raw_rows, count(*) AS detail_rows, 1::BIGINT AS order_rows
FROM ({RAW_AFTER_LOAD}) h WHERE commande_id IS NOT NULL GROUP BY commande_id
"""

DELIVERY_LEDGER = f"""
WITH {TYPED_DELIVERIES},
ranked AS (
    SELECT response_id, commande_id, rank() OVER (PARTITION BY commande_id ORDER BY fetched_at, response_id) AS place
    FROM delivered),
counts AS (
    SELECT response_id, count(place) AS n_records, count(place) - count(commande_id) AS null_key_rows,
        count(commande_id) FILTER (place > 1) AS skipped_rows, count(commande_id) FILTER (place = 1) AS added_rows
    FROM outcomes LEFT JOIN ranked USING (response_id) WHERE outcome = 'loaded' GROUP BY ALL)
SELECT * EXCLUDE (fetched_at) FROM outcomes LEFT JOIN counts USING (response_id)
"""

LIVE_SALES_SUMMARY = (
    f"WITH {_HISTORY} {sales_per_customer(first_seen(CUSTOMERS), first_seen(ORDERS))}"
)

LIVE_PRODUCT_PERFORMANCE = (
    f"WITH {_HISTORY} {sales_per_product(first_seen(PRODUCTS), first_seen(LINES))}"
)

LIVE_DAILY_SALES = f"""
WITH {_HISTORY},
counted AS (
    SELECT *, datetime_ingestion::DATE - date_commande > 7 AS late FROM history
    QUALIFY row_number() OVER (PARTITION BY commande_id ORDER BY client_id, date_commande, montant_total) = 1)
SELECT date_commande, count(*) AS n_orders, sum(montant_total) AS ventes, count(*) FILTER (late) AS late_orders,
    sum(montant_total) FILTER (late) AS late_ventes, max(datetime_ingestion) AS last_update
FROM counted WHERE date_commande IS NOT NULL GROUP BY ALL
"""

ENDPOINT_HEALTH = """
SELECT url, time_bucket(INTERVAL 5 MINUTES, scheduled_at) - to_minutes(back) AS window_start,
    count(*) AS n_responses, count(*) - count(*) FILTER (http_status < 400) AS n_failed,
    coalesce(sum(strlen(body)) FILTER (http_status < 400), 0)::BIGINT AS body_bytes
FROM feed_responses, unnest([0, 5]) AS shifts(back) GROUP BY ALL
"""

ENDPOINT_GAPS = """
SELECT *, ceil(epoch_us(gap_end - gap_start) / 60e6)::BIGINT - 1 AS missed_runs
FROM (SELECT url, scheduled_at AS gap_start, lead(scheduled_at) OVER (PARTITION BY url ORDER BY scheduled_at) AS gap_end
    FROM feed_responses WHERE http_status < 400)
WHERE gap_end > gap_start + INTERVAL 1 MINUTE
"""

UNPAID_ORDER_ALERTS = """
WITH timed AS (
    SELECT *, min(received_at) OVER (PARTITION BY commande_id) AS first_seen,
        first_seen + INTERVAL 168 HOURS AS deadline, max(received_at) OVER () AS clock,
        lower(trim(statut_paiement, ' ')) AS payment
    FROM feed_batches)
SELECT commande_id, first_seen, deadline, count(*) FILTER (payment = 'failed') > 0 AS had_failure
FROM timed WHERE commande_id IS NOT NULL AND received_at <= deadline AND deadline < clock
GROUP BY ALL HAVING count(*) FILTER (payment = 'paid' OR lower(trim(statut, ' ')) = 'cancelled') = 0
"""

STOCKOUTS = """
WITH readings AS (
    SELECT produit_id, received_at, min(stock) AS stock FROM feed_batches
    WHERE produit_id IS NOT NULL AND stock IS NOT NULL GROUP BY ALL)
SELECT sold_out.produit_id, min(sold_out.received_at) AS out_from, restocked.received_at AS back_at,
    count(*) AS n_readings, min(sold_out.stock) AS lowest_stock
FROM (FROM readings WHERE stock <= 0) sold_out ASOF LEFT JOIN (FROM readings WHERE stock > 0) restocked
    ON sold_out.produit_id = restocked.produit_id AND sold_out.received_at < restocked.received_at
GROUP BY ALL
"""

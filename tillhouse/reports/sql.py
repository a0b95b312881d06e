"""What the exact reports return, stated in DuckDB's SQL. The tests hold them to it."""

from tillhouse.plans.sql import sales_per_customer, sales_per_product

SALES_SUMMARY = sales_per_customer("FROM refined_clients", "FROM refined_commandes")

PRODUCT_PERFORMANCE = sales_per_product(
    "FROM refined_produits", "FROM refined_details_commandes"
)

DENORMALIZED_ORDER_LINES = """
WITH latest AS (
    FROM refined_paiements
    QUALIFY row_number() OVER (PARTITION BY commande_id ORDER BY date_paiement DESC NULLS LAST, paiement_id DESC) = 1)
SELECT l.*, client_id, date_commande, statut, nom_client, pays, nom_produit, paiement_id, mode_paiement, statut_paiement
FROM refined_details_commandes l
    LEFT JOIN refined_commandes USING (commande_id) LEFT JOIN refined_clients USING (client_id)
    LEFT JOIN refined_produits USING (produit_id) LEFT JOIN latest USING (commande_id)
"""

STATUS_TRANSITIONS = """
WITH states AS (
    SELECT commande_id, datetime_ingestion AS seen_at, min(lower(trim(statut, ' '))) AS to_status
    FROM (FROM raw_ecom_db UNION ALL FROM feed_batches) WHERE commande_id IS NOT NULL AND statut IS NOT NULL
    GROUP BY ALL),
steps AS (
    SELECT *, lag(to_status) OVER in_time AS from_status, epoch_us(seen_at - lag(seen_at) OVER in_time) AS micros
    FROM states WINDOW in_time AS (PARTITION BY commande_id ORDER BY seen_at))
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT commande_id) AS n_orders,
    avg(micros) / 3600e6 AS mean_hours
FROM steps WHERE from_status <> to_status GROUP BY ALL
"""

SALES_PER_DAY = """
SELECT *, sum(ventes) OVER (ORDER BY date_commande RANGE INTERVAL 6 DAYS PRECEDING) AS ventes_7d,
    sum(ventes) OVER (PARTITION BY date_trunc('month', date_commande) ORDER BY date_commande) AS ventes_mtd
FROM (SELECT date_commande, count(*) AS n_orders, count(DISTINCT client_id) AS n_clients, sum(montant_total) AS ventes
    FROM refined_commandes WHERE date_commande IS NOT NULL GROUP BY ALL)
"""

SALES_PER_LOCATION = """
SELECT CASE grouping(pays, ville) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS geo_level, pays, ville,
    count(*) AS n_orders, count(DISTINCT client_id) AS n_clients, sum(montant_total) AS ventes
FROM (SELECT client_id, montant_total, upper(trim(pays, ' ')) AS pays, upper(trim(ville, ' ')) AS ville
    FROM refined_commandes LEFT JOIN refined_clients USING (client_id))
GROUP BY ROLLUP (pays, ville)
"""

OUTCOMES_PER_METHOD = """
SELECT order_month, mode_paiement, count(*) AS n_payments,
    count(*) FILTER (status = 'paid') AS n_paid, count(*) FILTER (status = 'pending') AS n_pending,
    count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'refunded') AS n_refunded,
    count(*) FILTER (status IS NULL OR status NOT IN ('paid', 'pending', 'failed', 'refunded')) AS n_other,
    n_failed / nullif(n_paid + n_failed, 0) AS failure_rate
FROM (SELECT date_trunc('month', date_commande)::DATE AS order_month, lower(trim(mode_paiement, ' ')) AS mode_paiement,
        lower(trim(statut_paiement, ' ')) AS status
    FROM refined_paiements LEFT JOIN refined_commandes USING (commande_id))
GROUP BY order_month, mode_paiement
"""

RFM_SCORES = """
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT client_id, (DATE '2025-04-01' - max(date_commande))::INT AS recency_days, count(*) AS n_orders,
        coalesce(sum(montant_total), 0) AS spend
    FROM refined_commandes WHERE client_id IS NOT NULL AND date_commande < DATE '2025-04-01' GROUP BY ALL)
"""

RETENTION_BY_COHORT = """
WITH placed AS (
    SELECT *, date_trunc('month', min(date_commande) OVER (PARTITION BY client_id))::DATE AS cohort_month
    FROM refined_commandes WHERE client_id IS NOT NULL AND date_commande IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, date_commande)::INT AS months_since, cohort_size,
    count(DISTINCT client_id) AS active_clients, active_clients / cohort_size AS retention, sum(montant_total) AS ventes
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

IDENTITY_GROUPS = """
WITH RECURSIVE used AS (
    SELECT DISTINCT client_id, nullif(lower(trim(email, ' ')), '') AS email
    FROM raw_ecom_db WHERE client_id IS NOT NULL),
links AS (
    SELECT client_id, min(client_id) OVER (PARTITION BY email) AS other FROM used WHERE email IS NOT NULL
    QUALIFY other < client_id),
both_ways AS (FROM links UNION SELECT other, client_id FROM links),
reach AS (
    SELECT client_id AS origin, client_id FROM used ANTI JOIN links USING (client_id)
    UNION SELECT origin, other FROM reach JOIN both_ways USING (client_id))
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT client_id, min(origin) AS group_id FROM reach GROUP BY client_id)
"""

BEST_SELLERS_PER_COUNTRY = """
WITH sales AS (
    SELECT upper(trim(pays, ' ')) AS pays, produit_id, sum(sous_total) AS revenue,
        count(DISTINCT commande_id) AS n_orders
    FROM refined_details_commandes JOIN refined_commandes USING (commande_id) JOIN refined_clients USING (client_id)
    WHERE pays IS NOT NULL AND produit_id IS NOT NULL AND sous_total IS NOT NULL GROUP BY ALL)
SELECT pays, (row_number() OVER (PARTITION BY pays ORDER BY revenue DESC, produit_id))::INT AS rank_no,
    produit_id, nom_produit, revenue, n_orders
FROM sales LEFT JOIN refined_produits USING (produit_id) QUALIFY rank_no <= 10
"""

ABC_CLASSES = """
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS total
    FROM (SELECT produit_id, sum(sous_total) AS revenue FROM refined_details_commandes GROUP BY ALL)
    WHERE produit_id IS NOT NULL AND revenue > 0 WINDOW best_first AS (ORDER BY revenue DESC, produit_id))
SELECT produit_id, revenue, rank_no, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (so_far - revenue) < 80 * total THEN 'A' WHEN 100 * (so_far - revenue) < 95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_CHANGES = """
WITH steps AS (
    SELECT produit_id, date_commande, lag(date_commande) OVER in_time AS previous_date,
        lag(max(prix_unitaire)) OVER in_time AS previous_price, max(prix_unitaire) AS prix_unitaire
    FROM raw_ecom_db WHERE produit_id IS NOT NULL AND date_commande IS NOT NULL AND prix_unitaire IS NOT NULL
    GROUP BY produit_id, date_commande WINDOW in_time AS (PARTITION BY produit_id ORDER BY date_commande))
SELECT *, (prix_unitaire - previous_price)::DOUBLE / nullif(previous_price, 0)::DOUBLE AS change_ratio
FROM steps WHERE prix_unitaire <> previous_price
"""

DAYS_OF_STOCK = """
WITH latest AS (
    SELECT produit_id, stock, datetime_ingestion AS stock_seen_at FROM raw_ecom_db WHERE stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY produit_id ORDER BY datetime_ingestion DESC, stock) = 1),
sold AS (
    SELECT produit_id, sum(quantite)::BIGINT AS units
    FROM (SELECT DISTINCT commande_id, produit_id, quantite, prix_unitaire, sous_total FROM raw_ecom_db
        WHERE date_commande BETWEEN DATE '2025-03-04' AND DATE '2025-03-31') GROUP BY ALL)
SELECT produit_id, stock, stock_seen_at, coalesce(units, 0) AS units_28d,
    CASE WHEN stock IS NOT NULL AND units > 0 THEN 28 * greatest(stock::BIGINT, 0) / units END AS days_of_cover
FROM (SELECT DISTINCT produit_id FROM raw_ecom_db WHERE produit_id IS NOT NULL)
    LEFT JOIN latest USING (produit_id) LEFT JOIN sold USING (produit_id)
"""

_BASKET_MEMBERS = """
members AS (
    SELECT DISTINCT commande_id, produit_id FROM refined_details_commandes
    WHERE commande_id IS NOT NULL AND produit_id IS NOT NULL)"""

PRODUCT_PAIRS = f"""
WITH {_BASKET_MEMBERS},
counted AS (SELECT *, count(*) OVER (PARTITION BY produit_id) AS n FROM members)
SELECT a.produit_id AS produit_a, b.produit_id AS produit_b, count(*) AS n_orders, a.n AS orders_a, b.n AS orders_b,
    count(*) / a.n AS confidence, count(*) * (SELECT count(DISTINCT commande_id) FROM members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.commande_id = b.commande_id AND a.produit_id < b.produit_id
GROUP BY a.produit_id, b.produit_id, a.n, b.n HAVING count(*) >= 2
"""

BUNDLE_CANDIDATES = f"""
WITH RECURSIVE {_BASKET_MEMBERS},
occurrences AS (
    SELECT commande_id, [produit_id] AS items FROM members
    UNION ALL
    SELECT commande_id, items
    FROM (SELECT commande_id, list_append(items, produit_id) AS items
        FROM occurrences JOIN members USING (commande_id) WHERE produit_id > items[-1])
    QUALIFY count(*) OVER (PARTITION BY items)
        >= (SELECT greatest(3, count(DISTINCT commande_id) / 10000) FROM members))
SELECT array_to_string(items, ',') AS produit_ids, len(items)::INT AS n_products, count(*) AS n_orders
FROM occurrences WHERE len(items) >= 3 GROUP BY items
"""

CENTRAL_PRODUCTS = f"""
WITH RECURSIVE {_BASKET_MEMBERS},
edges AS (
    SELECT a.produit_id, b.produit_id AS partner, count(*) / sum(count(*)) OVER (PARTITION BY a.produit_id) AS share
    FROM members a JOIN members b ON a.commande_id = b.commande_id AND a.produit_id <> b.produit_id
    GROUP BY a.produit_id, b.produit_id),
nodes AS (SELECT produit_id, count(*) AS n_partners FROM edges GROUP BY ALL),
scores AS (
    SELECT 0 AS step, produit_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, partner, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN edges USING (produit_id) WHERE step < 20 GROUP BY step, partner)
SELECT produit_id, n_partners, score FROM scores JOIN nodes USING (produit_id) WHERE step = 20
"""

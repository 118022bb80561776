"""Reference SQL (DuckDB dialect) stating what the ledger reports return.

Each constant reads the stored tables as views under their own names
(``order_ledger``, ``risk_flags``) and computes one report independently of
the Spark code, so tests can compare the two. Times are UTC.
"""

# The ledger with its timestamp text read as a UTC instant (null when unreadable).
_TYPED_LEDGER = r"""
typed AS (
  SELECT order_id, user_id, country_code, product, amount, status,
         regexp_replace(timestamp, '([+-][0-9]{2}:[0-9]{2})Z$', '\1') AS s
  FROM order_ledger),
ledger AS (
  SELECT order_id, user_id, country_code, product, amount, status,
         CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2}|Z)?$')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(s, '([+-][0-9]{2}:[0-9]{2}|Z)$') THEN s
                                                 ELSE s || '+00:00' END AS TIMESTAMPTZ)) END AS timestamp
  FROM typed)
"""

# Exact revenue of finite amounts rounded half away from zero to cents.
_REVENUE = """CASE WHEN max(CASE WHEN abs(amount) >= 1e17 THEN 1 END) IS NOT NULL
     THEN round(sum(amount), 2)
     ELSE CAST(round(sum(CASE WHEN abs(amount) < 1e17 THEN CAST(amount AS DECIMAL(28,10)) END), 2) AS DOUBLE) END"""
_FINITE = "amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)"

SCAN_LEDGER_SQL = f"WITH {_TYPED_LEDGER} SELECT * FROM ledger"

APPROVED_ORDERS_SQL = f"WITH {_TYPED_LEDGER} SELECT * FROM ledger WHERE status = 'APPROVED'"

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country_code, {_REVENUE} AS total_revenue FROM order_ledger WHERE {_FINITE}
GROUP BY country_code ORDER BY total_revenue DESC, country_code"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, {_REVENUE} AS total_revenue FROM order_ledger WHERE {_FINITE}
GROUP BY product ORDER BY total_revenue DESC, product"""

APPROVED_REVENUE_BY_COUNTRY_SQL = f"""
SELECT country_code, {_REVENUE} AS total_revenue FROM order_ledger
WHERE status = 'APPROVED' AND {_FINITE}
GROUP BY country_code ORDER BY total_revenue DESC, country_code"""

APPROVED_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, {_REVENUE} AS total_revenue FROM order_ledger
WHERE status = 'APPROVED' AND {_FINITE}
GROUP BY product ORDER BY total_revenue DESC, product"""

ORDERS_BY_STATUS_SQL = "SELECT status, count(*) AS total_orders FROM order_ledger GROUP BY status"

KPI_TOTAL_ORDERS_SQL = "SELECT count(*) AS total_orders FROM order_ledger"

KPI_TOTAL_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue
FROM ({APPROVED_REVENUE_BY_COUNTRY_SQL})"""

RECENT_ORDERS_SQL = f"""
WITH {_TYPED_LEDGER}
SELECT order_id, user_id, country_code, product, amount, status, timestamp FROM ledger
WHERE timestamp IS NOT NULL ORDER BY timestamp DESC, order_id DESC LIMIT 10"""

KPI_AVERAGE_TICKET_SQL = f"""
SELECT CAST(avg(CAST(amount AS DECIMAL(28,10))) AS DOUBLE) AS average_ticket
FROM ({RECENT_ORDERS_SQL}) WHERE {_FINITE}"""

STATUS_SHARE_SQL = """
SELECT status, count(*) AS total_orders,
       CAST(100.0 * count(*) / sum(count(*)) OVER () AS DOUBLE) AS percent
FROM order_ledger GROUP BY status"""

LABELLED_STATUS_SHARE_SQL = f"""
SELECT status,
       CASE status WHEN 'APPROVED' THEN 'Aprobada' WHEN 'BLOCKED' THEN 'Fraude Bloqueado' ELSE status END AS label,
       total_orders, percent
FROM ({STATUS_SHARE_SQL})"""

REFRESH_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({APPROVED_REVENUE_BY_COUNTRY_SQL})) AS countries,
       (SELECT count(*) FROM ({APPROVED_REVENUE_BY_PRODUCT_SQL})) AS products,
       (SELECT count(*) FROM order_ledger) AS orders"""

# Country code -> display label, as the dashboard shows them.
_COUNTRY_LABEL = """CASE country_code WHEN 'AR' THEN 'Argentina' WHEN 'CR' THEN 'Costa Rica' WHEN 'MX' THEN 'México'
  WHEN 'BR' THEN 'Brasil' WHEN 'US' THEN 'USA' WHEN 'HN' THEN 'Honduras' WHEN 'GT' THEN 'Guatemala'
  WHEN 'CO' THEN 'Colombia' WHEN 'PE' THEN 'Perú' ELSE country_code END"""
_STATUS_LABEL = "CASE status WHEN 'APPROVED' THEN 'APROBADO' WHEN 'BLOCKED' THEN 'FRAUDE BLOQUEADO' ELSE status END"
_BAND = """CASE WHEN amount IS NULL OR isnan(amount) THEN NULL WHEN amount >= 500 THEN 2
  WHEN amount >= 100 THEN 1 ELSE 0 END"""

DISPLAY_LABELS_SQL = f"""
SELECT order_id, {_COUNTRY_LABEL} AS country_label, {_STATUS_LABEL} AS status_label FROM order_ledger"""

THRESHOLD_BANDS_SQL = f"""
SELECT order_id, amount, CAST({_BAND} AS INTEGER) AS band,
       CASE {_BAND} WHEN 0 THEN 'green' WHEN 1 THEN 'yellow' WHEN 2 THEN 'red' END AS color
FROM order_ledger"""

LABELLED_COUNTRY_REVENUE_SQL = f"""
SELECT country_code, {_COUNTRY_LABEL} AS label, total_revenue FROM ({APPROVED_REVENUE_BY_COUNTRY_SQL})"""

FILTERED_REPORTS_SQL = f"""
SELECT country_code, status, count(*) AS total_orders,
       coalesce(CASE WHEN max(CASE WHEN {_FINITE} AND abs(amount) >= 1e17 THEN 1 END) IS NOT NULL
                     THEN round(sum(CASE WHEN {_FINITE} THEN amount END), 2)
                     ELSE CAST(round(sum(CASE WHEN {_FINITE} AND abs(amount) < 1e17
                                              THEN CAST(amount AS DECIMAL(28,10)) END), 2) AS DOUBLE) END, 0.0)
         AS total_revenue
FROM order_ledger
WHERE country_code IN ('CR', 'PA', 'pa', 'US') AND status IN ('APPROVED', 'BLOCKED')
GROUP BY country_code, status"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product ASC NULLS LAST) AS BIGINT) AS rank,
       product, total_revenue
FROM ({APPROVED_REVENUE_BY_PRODUCT_SQL})
ORDER BY total_revenue DESC, product ASC NULLS LAST LIMIT 5"""

REVENUE_IN_PERIOD_SQL = f"""
WITH {_TYPED_LEDGER}
SELECT country_code, {_REVENUE} AS total_revenue FROM ledger
WHERE status = 'APPROVED' AND {_FINITE} AND timestamp >= TIMESTAMP '2025-03-30 00:00:00'
  AND timestamp < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY country_code"""

RECENT_ORDERS_VIEW_SQL = f"""
SELECT *, count(*) OVER () AS shown FROM ({RECENT_ORDERS_SQL}) WHERE status = 'BLOCKED'"""

ISO_TIMESTAMPS_SQL = f"""
WITH {_TYPED_LEDGER}
SELECT l.order_id, o.timestamp AS raw, l.timestamp AS ts,
       strftime(l.timestamp, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso
FROM ledger l JOIN order_ledger o USING (order_id)"""

SEED_RISK_COUNTRIES_SQL = """
WITH seed(country_code, seed_risk, forced) AS (VALUES
  ('PA', true, true), ('SV', true, true), ('CL', true, true), ('NI', true, true),
  ('CR', false, false), ('US', false, false), ('MX', false, false), ('AR', false, false), ('BR', false, false),
  ('CO', false, false), ('PE', false, false), ('GT', false, false), ('HN', false, false))
SELECT coalesce(f.country_code, s.country_code) AS country_code,
       CASE WHEN s.forced THEN true ELSE coalesce(f.is_risk, s.seed_risk) END AS is_risk
FROM risk_flags f FULL OUTER JOIN seed s ON f.country_code = s.country_code"""

REFERENCE_SQL = {
    "scan_ledger": SCAN_LEDGER_SQL,
    "approved_orders": APPROVED_ORDERS_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_by_product": REVENUE_BY_PRODUCT_SQL,
    "approved_revenue_by_country": APPROVED_REVENUE_BY_COUNTRY_SQL,
    "approved_revenue_by_product": APPROVED_REVENUE_BY_PRODUCT_SQL,
    "orders_by_status": ORDERS_BY_STATUS_SQL,
    "kpi_total_orders": KPI_TOTAL_ORDERS_SQL,
    "kpi_total_revenue": KPI_TOTAL_REVENUE_SQL,
    "kpi_average_ticket": KPI_AVERAGE_TICKET_SQL,
    "recent_orders": RECENT_ORDERS_SQL,
    "status_share": STATUS_SHARE_SQL,
    "labelled_status_share": LABELLED_STATUS_SHARE_SQL,
    "refresh_summary": REFRESH_SUMMARY_SQL,
    "display_labels": DISPLAY_LABELS_SQL,
    "threshold_bands": THRESHOLD_BANDS_SQL,
    "labelled_country_revenue": LABELLED_COUNTRY_REVENUE_SQL,
    "filtered_reports": FILTERED_REPORTS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "revenue_in_period": REVENUE_IN_PERIOD_SQL,
    "recent_orders_view": RECENT_ORDERS_VIEW_SQL,
    "iso_timestamps": ISO_TIMESTAMPS_SQL,
    "seed_risk_countries": SEED_RISK_COUNTRIES_SQL,
}

"""Reference SQL of the reports over time and over table versions, in another engine's dialect, for the tests."""

from salesstrata.plans.batch_sql import GOLD_SUMMARY_SQL, PRICED_SILVER_SQL, SCHEMA_DRIFT_FILES_SQL, gold_sql_over, priced_silver_sql_over

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (
  SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(sum(total_net_revenue) AS DECIMAL(38,2)) AS net_revenue
  FROM ({GOLD_SUMMARY_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT m.region, m.month, m.net_revenue, p.net_revenue AS previous_month_net, y.net_revenue AS previous_year_net,
  CASE WHEN p.net_revenue <> 0 THEN
    100 * (CAST(m.net_revenue AS DOUBLE) - CAST(p.net_revenue AS DOUBLE)) / CAST(p.net_revenue AS DOUBLE) END AS change_pct,
  (SELECT CAST(sum(t.net_revenue) AS DECIMAL(38,2)) FROM m t WHERE t.region IS NOT DISTINCT FROM m.region
    AND year(t.month) = year(m.month) AND t.month <= m.month) AS year_to_date_net
FROM m
LEFT JOIN m p ON p.region IS NOT DISTINCT FROM m.region AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN m y ON y.region IS NOT DISTINCT FROM m.region AND y.month = m.month - INTERVAL 12 MONTH
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, net_amount FROM ({PRICED_SILVER_SQL})
  WHERE order_status = 'COMPLETED' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM s GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
  any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
  CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_revenue
FROM s JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (
  SELECT DISTINCT customer_id, product_name FROM ({PRICED_SILVER_SQL})
  WHERE order_status = 'COMPLETED' AND customer_id <> 'C000000000' AND product_name IS NOT NULL),
n AS (SELECT product_name, count(*) AS n FROM b GROUP BY product_name),
p AS (
  SELECT x.product_name, y.product_name AS other_product, count(*) AS shared_buyers
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name <> y.product_name GROUP BY ALL),
s AS (
  SELECT p.*, shared_buyers / (a.n + o.n - shared_buyers) AS similarity
  FROM p JOIN n a USING (product_name) JOIN n o ON o.product_name = p.other_product)
SELECT product_name, CAST(row_number() OVER w AS INT) AS rank, other_product, shared_buyers, similarity
FROM s WINDOW w AS (PARTITION BY product_name ORDER BY similarity DESC, other_product) QUALIFY rank <= 10
"""

# Every version of every environment, those no longer stored included.
VERSIONS_SQL = """
SELECT r.env_name, r.started_at, row_number() OVER (PARTITION BY r.env_name ORDER BY r.started_at) AS version
FROM refresh_runs r WHERE EXISTS (
  SELECT 1 FROM delivered_files f WHERE f.environment = r.env_name AND f.delivered_at <= r.started_at)
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS ({VERSIONS_SQL}),
d AS (
  SELECT v.env_name, v.version, s.order_date, count(*) AS transactions,
    CAST(coalesce(sum(s.net_amount), 0) AS DECIMAL(38,2)) AS net
  FROM v JOIN delivered_files f ON f.environment = v.env_name AND f.delivered_at <= v.started_at
  JOIN ({PRICED_SILVER_SQL}) s ON s.source_file = f.file_name AND s.order_status = 'COMPLETED' GROUP BY ALL)
SELECT b.env_name, CAST(b.version AS INT) AS version, b.order_date, a.net AS previous_net, b.net AS net_revenue,
  a.transactions AS previous_transactions, b.transactions
FROM d a JOIN d b ON a.env_name = b.env_name AND a.version + 1 = b.version AND a.order_date IS NOT DISTINCT FROM b.order_date
WHERE a.net <> b.net OR a.transactions <> b.transactions
"""

GOLD_VERSION_HISTORY_SQL = f"""
WITH v AS ({VERSIONS_SQL}),
kept AS (
  SELECT v.*, v.version = max(v.version) OVER (PARTITION BY v.env_name) AS is_current FROM v
  LEFT JOIN version_retention t USING (env_name)
  QUALIFY t.keep_versions IS NULL OR v.version > max(v.version) OVER (PARTITION BY v.env_name) - greatest(t.keep_versions, 1)),
f AS (SELECT k.*, d.file_name, d.delivered_at FROM kept k JOIN delivered_files d ON d.environment = k.env_name AND d.delivered_at <= k.started_at),
inputs AS (SELECT env_name, version, count(*) AS input_files, max(delivered_at) AS last_delivered_at FROM f GROUP BY ALL),
lines AS (
  SELECT env_name, version, count(l.source_file) AS n FROM f LEFT JOIN (
    SELECT source_file FROM sales_transactions UNION ALL SELECT source_file FROM malformed_lines) l ON l.source_file = f.file_name GROUP BY ALL),
groups AS (
  SELECT env_name, version, count(*) AS n FROM (
    SELECT DISTINCT env_name, version, order_date, region, category FROM f
    JOIN ({PRICED_SILVER_SQL}) s ON s.source_file = f.file_name AND s.order_status = 'COMPLETED') GROUP BY ALL)
SELECT k.env_name, t.table_name, CAST(k.version AS INT) AS version, k.started_at AS built_at, i.input_files, i.last_delivered_at,
  CASE WHEN t.table_name LIKE 'gold%' THEN coalesce(g.n, 0) ELSE l.n END AS row_count, k.is_current
FROM kept k JOIN inputs i USING (env_name, version) JOIN lines l USING (env_name, version)
LEFT JOIN groups g USING (env_name, version)
CROSS JOIN (VALUES ('bronze_sales_transactions'), ('silver_sales_transactions'), ('gold_sales_summary')) t(table_name)
"""

# Gold of the production environment one version below its last one.
ENVIRONMENT_ROLLBACK_SQL = gold_sql_over(priced_silver_sql_over(f"""(
  SELECT s.* FROM sales_transactions s JOIN delivered_files f ON f.file_name = s.source_file AND f.environment = 'prd'
  WHERE f.delivered_at <= (SELECT started_at FROM ({VERSIONS_SQL}) WHERE env_name = 'prd' ORDER BY version DESC LIMIT 1 OFFSET 1))"""))

DELIVERY_WITHDRAWAL_SQL = gold_sql_over(f"""(
  SELECT s.* FROM ({PRICED_SILVER_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM ({SCHEMA_DRIFT_FILES_SQL}) w WHERE w.file_name = s.source_file))""")

_STATE = (
    "order_date, customer_id, product_name, category, quantity, unit_price, discount_pct, payment_method, "
    "region, order_status, gross_amount, net_amount"
)

ORDER_HISTORY_SQL = f"""
WITH r AS (
  SELECT s.*, f.delivered_at, row({_STATE}) AS state FROM ({PRICED_SILVER_SQL}) s
  JOIN delivered_files f ON f.file_name = s.source_file WHERE s.order_id IS NOT NULL),
c AS (
  SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS changed FROM r
  WINDOW w AS (PARTITION BY order_id ORDER BY delivered_at, source_file, line_no)),
v AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY order_id ORDER BY delivered_at, source_file, line_no ROWS UNBOUNDED PRECEDING) AS version FROM c),
g AS (
  SELECT order_id, version, {", ".join(f"any_value({c}) AS {c}" for c in _STATE.split(", "))},
    min(delivered_at) AS valid_from, count(*) AS record_count FROM v GROUP BY order_id, version)
SELECT order_id, CAST(version AS INT) AS version, {_STATE}, valid_from, lead(valid_from) OVER w AS valid_to,
  lead(version) OVER w IS NULL AS is_current, record_count
FROM g WINDOW w AS (PARTITION BY order_id ORDER BY version)
"""


def _bare(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\x0B\\p{{Z}}]+|[\\s\\x0B\\p{{Z}}]+$', '', 'g')"


def _thousands(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?\\d{{1,3}}(,\\d{{3}})+(\\.\\d*)?') THEN replace({c}, ',', '') ELSE {c} END"


def _meant(c: str) -> str:
    return (
        f"coalesce((SELECT min_by(allowed_value, ordinal) FROM documented_domains d WHERE d.column_name = '{c}' "
        f"AND lower(d.allowed_value) = lower({_bare('r.' + c)})), a.{c}) AS {c}"
    )


_RENOTED_SQL = f"""(
  SELECT * REPLACE (
    regexp_replace(regexp_replace({_bare('order_date')}, '^(\\d\\d)/(\\d\\d)/(\\d{{4}})$', '\\3-\\1-\\2'),
      '^(\\d{{4}})/(\\d\\d)/(\\d\\d)$', '\\1-\\2-\\3') AS order_date,
    regexp_replace({_thousands(_bare('quantity'))}, '^([^.]*)\\.0+$', '\\1') AS quantity,
    {_thousands("regexp_replace(" + _bare('unit_price') + ", '^[$]', '')")} AS unit_price,
    regexp_replace({_bare('discount_pct')}, '%$', '') AS discount_pct)
  FROM sales_transactions)"""

# Casts that succeed on the raw text keep their value; the others take that of the changed notation.
SALES_REPAIR_SQL = f"""
WITH b AS ({PRICED_SILVER_SQL}), n AS ({PRICED_SILVER_SQL.replace("sales_transactions", _RENOTED_SQL)}),
a AS (
  SELECT b.* REPLACE (coalesce(b.order_date, n.order_date) AS order_date, coalesce(b.quantity, n.quantity) AS quantity,
    coalesce(b.unit_price, n.unit_price) AS unit_price, coalesce(b.discount_pct, n.discount_pct) AS discount_pct)
  FROM b JOIN n USING (source_file, line_no)),
m AS (
  SELECT a.source_file, a.line_no, a.order_id, a.order_date, a.customer_id, a.product_name, {_meant("category")}, a.quantity, a.unit_price,
    a.discount_pct, {_meant("payment_method")}, {_meant("region")}, {_meant("order_status")},
    CAST(a.quantity * a.unit_price AS DECIMAL(21,2)) AS gross_amount,
    CAST(round(CAST(a.quantity * a.unit_price AS DECIMAL(21,2)) * (100 - a.discount_pct) * 0.01, 2) AS DECIMAL(27,2)) AS net_amount
  FROM a JOIN sales_transactions r USING (source_file, line_no))
SELECT * FROM m EXCEPT ALL SELECT source_file, line_no, order_id, {_STATE} FROM b
"""

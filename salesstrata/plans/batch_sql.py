"""Reference SQL (DuckDB dialect) for the batch jobs, used as test oracles.

Each constant restates one job independently of Spark, over the same tables
registered as views under their names. Money stays DECIMAL throughout:
DuckDB evaluates decimal division and AVG in DOUBLE, so the net amount is
written as a multiplication by 0.01 and the mean is computed from the sum
in cents with the two half-up roundings (to 6 places, then to cents) spelled
out in integer arithmetic.
"""

# ASCII white space ignored around values before casting.
_BLANKS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _stripped(c: str) -> str:
    return f"trim({c}, {_BLANKS})"


# Four-digit year from 0001, month and day of one or two digits, optional time of day.
_YEAR_TEXT = "([1-9]\\d{3}|0[1-9]\\d{2}|00[1-9]\\d|000[1-9])"
_DATE_TEXT = _YEAR_TEXT + "-\\d{1,2}-\\d{1,2}([ T]\\d{1,2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?)?"
_DECIMAL_TEXT = "[+-]?(\\d+(\\.\\d*)?|\\.\\d+)"


def _date(c: str) -> str:
    s = _stripped(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '{_DATE_TEXT}') THEN "
        f"try_cast(regexp_extract({s}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1) AS DATE) END"
    )


def _int(c: str) -> str:
    s = _stripped(c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?\\d+') THEN try_cast({s} AS INTEGER) END"


def _decimal(c: str, precision: int, scale: int) -> str:
    s = _stripped(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '{_DECIMAL_TEXT}') "
        f"THEN try_cast({s} AS DECIMAL({precision},{scale})) END"
    )


def silver_sql_over(relation: str) -> str:
    """Silver rows (without amounts) of the raw records in `relation`."""
    return f"""
SELECT
  order_id,
  {_date('order_date')} AS order_date,
  customer_id,
  trim(product_name, ' ') AS product_name,
  trim(category, ' ') AS category,
  {_int('quantity')} AS quantity,
  {_decimal('unit_price', 10, 2)} AS unit_price,
  {_decimal('discount_pct', 5, 2)} AS discount_pct,
  trim(payment_method, ' ') AS payment_method,
  trim(region, ' ') AS region,
  upper(trim(order_status, ' ')) AS order_status,
  source_file,
  line_no
FROM {relation}
"""


SILVER_SQL = silver_sql_over("sales_transactions")

def priced_silver_sql_over(relation: str) -> str:
    """Silver rows with gross and net amounts of the raw records in `relation`."""
    return f"""
SELECT *,
  CAST(quantity * unit_price AS DECIMAL(21,2)) AS gross_amount,
  CAST(round(CAST(quantity * unit_price AS DECIMAL(21,2)) * (100 - discount_pct) * 0.01, 2) AS DECIMAL(27,2))
    AS net_amount
FROM ({silver_sql_over(relation)})
"""


PRICED_SILVER_SQL = priced_silver_sql_over("sales_transactions")


def gold_sql_over(silver_relation: str) -> str:
    """Gold rows of the priced silver rows in `silver_relation`."""
    return _gold_from(silver_relation)


def _gold_from(silver_relation: str) -> str:
    return f"""
SELECT order_date, region, category,
  CAST(count(*) AS BIGINT) AS total_transactions,
  CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(gross_amount) AS DECIMAL(31,2)) AS total_gross_revenue,
  CAST(sum(net_amount) AS DECIMAL(37,2)) AS total_net_revenue,
  CASE WHEN count(net_amount) > 0 THEN CAST(
    CAST(sign(sum(net_amount * 100)::HUGEINT)
         * ((((2 * abs(sum(net_amount * 100)::HUGEINT) * 10000 + count(net_amount))
              // (2 * count(net_amount))) + 5000) // 10000) AS DECIMAL(38,0)) * 0.01
    AS DECIMAL(28,2)) END AS avg_transaction_value
FROM ({silver_relation})
WHERE order_status = 'COMPLETED'
GROUP BY order_date, region, category
"""


GOLD_SUMMARY_SQL = _gold_from(PRICED_SILVER_SQL)

SILVER_TRANSFORM_SQL = f"""
SELECT order_id, order_date, customer_id, product_name, category, quantity, unit_price,
  discount_pct, payment_method, region, order_status, gross_amount, net_amount,
  source_file AS _source_file_path
FROM ({PRICED_SILVER_SQL})
"""

COMPLETED_SALES_SQL = f"SELECT * FROM ({SILVER_TRANSFORM_SQL}) WHERE order_status = 'COMPLETED'"

BRONZE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM sales_transactions"

BRONZE_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS row_count
FROM sales_transactions GROUP BY order_status ORDER BY row_count DESC
"""

SILVER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, CAST(count(*) AS BIGINT) AS row_count
FROM ({SILVER_SQL}) GROUP BY order_status ORDER BY row_count DESC
"""


def _nulls(c: str) -> str:
    return f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"


SILVER_NULL_PROFILE_SQL = f"""
SELECT {_nulls('order_id')} AS null_order_id, {_nulls('order_date')} AS null_order_date,
  {_nulls('customer_id')} AS null_customer_id, {_nulls('quantity')} AS null_quantity,
  {_nulls('unit_price')} AS null_unit_price, {_nulls('gross_amount')} AS null_gross_amount,
  {_nulls('net_amount')} AS null_net_amount
FROM ({PRICED_SILVER_SQL})
"""

GATE_NULL_COUNT_SQL = f"""
SELECT *, null_order_id + null_order_date + null_net_amount AS total_nulls FROM (
  SELECT {_nulls('order_id')} AS null_order_id, {_nulls('order_date')} AS null_order_date,
    {_nulls('net_amount')} AS null_net_amount
  FROM ({PRICED_SILVER_SQL}))
"""

AMOUNT_RECHECK_SQL = f"""
SELECT order_id, quantity, unit_price, discount_pct, gross_amount, net_amount,
  CAST(quantity * unit_price AS DECIMAL(21,2)) AS expected_gross,
  CAST(round(quantity * unit_price * (100 - discount_pct) * 0.01, 2) AS DECIMAL(27,2)) AS expected_net
FROM ({PRICED_SILVER_SQL})
"""


def _flag(cond: str) -> str:
    return f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"


INVALID_VALUES_SQL = f"""
SELECT {_flag('quantity <= 0')} AS invalid_quantity,
  {_flag('unit_price <= 0')} AS invalid_unit_price,
  {_flag('discount_pct < 0 OR discount_pct > 100')} AS invalid_discount,
  {_flag('net_amount < 0')} AS negative_net_amount
FROM ({PRICED_SILVER_SQL})
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM sales_transactions
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM ({SILVER_SQL})
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM ({GOLD_SUMMARY_SQL})
"""

GOLD_CARDINALITY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS gold_rows,
  CAST(count(DISTINCT order_date) AS BIGINT) AS distinct_dates,
  CAST(count(DISTINCT region) AS BIGINT) AS distinct_regions,
  CAST(count(DISTINCT category) AS BIGINT) AS distinct_categories
FROM ({GOLD_SUMMARY_SQL})
"""


def _revenue_by(dim: str) -> str:
    return f"""
SELECT {dim}, CAST(sum(total_net_revenue) AS DECIMAL(38,2)) AS net_revenue,
  CAST(sum(total_transactions) AS BIGINT) AS transactions,
  CAST(sum(total_units_sold) AS BIGINT) AS units_sold
FROM ({GOLD_SUMMARY_SQL}) GROUP BY {dim} ORDER BY net_revenue DESC NULLS LAST
"""


REVENUE_BY_REGION_SQL = _revenue_by("region")
REVENUE_BY_CATEGORY_SQL = _revenue_by("category")

REVENUE_BY_DATE_SQL = f"""
SELECT order_date, CAST(sum(total_net_revenue) AS DECIMAL(38,2)) AS net_revenue,
  CAST(sum(total_gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(sum(total_transactions) AS BIGINT) AS transactions,
  CAST(sum(total_units_sold) AS BIGINT) AS units_sold
FROM ({GOLD_SUMMARY_SQL}) GROUP BY order_date ORDER BY order_date NULLS LAST
"""

EXCLUDED_STATUSES_SQL = f"""
SELECT order_status, CAST(count(*) AS BIGINT) AS excluded_count
FROM ({SILVER_SQL}) WHERE order_status <> 'COMPLETED'
GROUP BY order_status ORDER BY excluded_count DESC
"""

REVENUE_RECONCILIATION_SQL = f"""
SELECT 'silver_completed' AS source, CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_net_revenue,
  CAST(sum(gross_amount) AS DECIMAL(38,2)) AS total_gross_revenue,
  CAST(count(*) AS BIGINT) AS transaction_count
FROM ({PRICED_SILVER_SQL}) WHERE order_status = 'COMPLETED'
UNION ALL
SELECT 'gold_aggregated', CAST(sum(total_net_revenue) AS DECIMAL(38,2)),
  CAST(sum(total_gross_revenue) AS DECIMAL(38,2)), CAST(coalesce(sum(total_transactions), 0) AS BIGINT)
FROM ({GOLD_SUMMARY_SQL})
"""

REVENUE_DIFF_SQL = f"""
SELECT CAST(abs(
  coalesce((SELECT sum(net_amount) FROM ({PRICED_SILVER_SQL}) WHERE order_status = 'COMPLETED'), 0)
  - coalesce((SELECT sum(total_net_revenue) FROM ({GOLD_SUMMARY_SQL})), 0)) AS DECIMAL(38,2)) AS diff
"""

PER_GRAIN_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT order_date, region, category, sum(net_amount) AS silver_net, count(*) AS silver_transactions
  FROM ({PRICED_SILVER_SQL}) WHERE order_status = 'COMPLETED'
  GROUP BY order_date, region, category),
g AS ({GOLD_SUMMARY_SQL})
SELECT
  CASE WHEN s.silver_transactions IS NOT NULL THEN s.order_date ELSE g.order_date END AS order_date,
  CASE WHEN s.silver_transactions IS NOT NULL THEN s.region ELSE g.region END AS region,
  CASE WHEN s.silver_transactions IS NOT NULL THEN s.category ELSE g.category END AS category,
  CAST(coalesce(s.silver_net, 0) AS DECIMAL(38,2)) AS silver_net,
  CAST(coalesce(g.total_net_revenue, 0) AS DECIMAL(38,2)) AS gold_net,
  CAST(coalesce(s.silver_transactions, 0) AS BIGINT) AS silver_transactions,
  CAST(coalesce(g.total_transactions, 0) AS BIGINT) AS gold_transactions,
  CAST(coalesce(s.silver_net, 0) - coalesce(g.total_net_revenue, 0) AS DECIMAL(38,2)) AS net_diff
FROM s FULL OUTER JOIN g
  ON s.order_date IS NOT DISTINCT FROM g.order_date
 AND s.region IS NOT DISTINCT FROM g.region
 AND s.category IS NOT DISTINCT FROM g.category
"""

GOLD_BACKFILL_RANGE_SQL = _gold_from(
    f"SELECT * FROM ({PRICED_SILVER_SQL}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
)

QUALITY_GATE_SQL = f"""
WITH b AS (SELECT count(*) AS n FROM sales_transactions),
s AS (SELECT count(*) AS n,
        sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) + sum(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END)
        + sum(CASE WHEN net_amount IS NULL THEN 1 ELSE 0 END) AS nulls,
        sum(CASE WHEN order_status = 'COMPLETED' THEN net_amount END) AS net
      FROM ({PRICED_SILVER_SQL})),
g AS (SELECT count(*) AS n, sum(total_net_revenue) AS net FROM ({GOLD_SUMMARY_SQL})),
m AS (SELECT b.n AS bn, s.n AS sn, s.nulls AS nulls, g.n AS gn,
        abs(coalesce(s.net, 0) - coalesce(g.net, 0)) AS diff FROM b, s, g)
SELECT 1 AS check_id, 'bronze has rows' AS check_name, CAST(bn AS DECIMAL(38,2)) AS observed,
  coalesce(bn > 0, false) AS passed FROM m
UNION ALL SELECT 2, 'silver rows equal bronze rows', CAST(sn AS DECIMAL(38,2)), coalesce(sn = bn, false) FROM m
UNION ALL SELECT 3, 'no NULL order_id, order_date or net_amount in silver', CAST(nulls AS DECIMAL(38,2)),
  coalesce(nulls = 0, false) FROM m
UNION ALL SELECT 4, 'gold has rows', CAST(gn AS DECIMAL(38,2)), coalesce(gn > 0, false) FROM m
UNION ALL SELECT 5, 'completed silver net revenue equals gold net revenue', CAST(diff AS DECIMAL(38,2)),
  coalesce(diff = 0, false) FROM m
ORDER BY 1
"""

CAST_FAILURES_SQL = f"""
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS failure_count FROM (
  SELECT 'order_date' AS column_name, order_date AS raw_value FROM sales_transactions
    WHERE order_date IS NOT NULL AND ({_date('order_date')}) IS NULL
  UNION ALL SELECT 'quantity', quantity FROM sales_transactions
    WHERE quantity IS NOT NULL AND ({_int('quantity')}) IS NULL
  UNION ALL SELECT 'unit_price', unit_price FROM sales_transactions
    WHERE unit_price IS NOT NULL AND ({_decimal('unit_price', 10, 2)}) IS NULL
  UNION ALL SELECT 'discount_pct', discount_pct FROM sales_transactions
    WHERE discount_pct IS NOT NULL AND ({_decimal('discount_pct', 5, 2)}) IS NULL)
GROUP BY column_name, raw_value
"""

INVALID_ROWS_SQL = f"""
SELECT * FROM (
  SELECT source_file, line_no, order_id,
    order_id IS NULL AS null_order_id, order_date IS NULL AS null_order_date,
    net_amount IS NULL AS null_net_amount,
    coalesce(quantity <= 0, false) AS invalid_quantity,
    coalesce(unit_price <= 0, false) AS invalid_unit_price,
    coalesce(discount_pct < 0 OR discount_pct > 100, false) AS invalid_discount,
    coalesce(net_amount < 0, false) AS negative_net_amount
  FROM ({PRICED_SILVER_SQL}))
WHERE null_order_id OR null_order_date OR null_net_amount OR invalid_quantity
   OR invalid_unit_price OR invalid_discount OR negative_net_amount
"""

DOMAIN_VIOLATIONS_SQL = f"""
WITH s AS ({SILVER_SQL}),
v AS (
  SELECT 'category' AS column_name, category AS value FROM s
  UNION ALL SELECT 'payment_method', payment_method FROM s
  UNION ALL SELECT 'region', region FROM s
  UNION ALL SELECT 'order_status', order_status FROM s)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count
FROM v
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM documented_domains d WHERE d.column_name = v.column_name AND d.allowed_value = v.value)
GROUP BY column_name, value
"""

_EXPECTED_HEADER = (
    "['order_id', 'order_date', 'customer_id', 'product_name', 'category', 'quantity', "
    "'unit_price', 'discount_pct', 'payment_method', 'region', 'order_status']"
)

SCHEMA_DRIFT_FILES_SQL = f"""
WITH h AS (
  SELECT file_name, environment,
    list_transform(string_split(header_line, ','), lambda x: trim(x, ' ')) AS names,
    {_EXPECTED_HEADER} AS expected
  FROM delivered_files)
SELECT file_name, environment,
  list_filter(expected, lambda x: NOT list_contains(names, x)) AS missing_columns,
  list_filter(names, lambda x: NOT list_contains(expected, x)) AS extra_columns,
  list_filter(names, lambda x: list_contains(expected, x))
    <> list_filter(expected, lambda x: list_contains(names, x)) AS reordered
FROM h WHERE names <> expected
"""

DELIVERY_LATENESS_SQL = f"""
WITH f AS (
  SELECT file_name, environment,
    DATE '1970-01-01' + CAST(floor(epoch_us(delivered_at) / 86400000000) AS INTEGER) AS delivered_date
  FROM delivered_files),
r AS (SELECT source_file, order_date AS d FROM ({SILVER_SQL}))
SELECT f.file_name, f.environment, f.delivered_date,
  CAST(count(r.source_file) AS BIGINT) AS record_count,
  CAST(count(r.source_file) - count(r.d) AS BIGINT) AS unparsed_dates,
  min(r.d) AS min_order_date, max(r.d) AS max_order_date,
  CAST(count(*) FILTER (WHERE r.d < f.delivered_date - INTERVAL 7 DAY) AS BIGINT) AS late_records
FROM f LEFT JOIN r ON r.source_file = f.file_name
GROUP BY f.file_name, f.environment, f.delivered_date
"""

ROWS_PER_SOURCE_FILE_SQL = """
SELECT f.file_name, f.environment, f.delivered_at,
  CAST(coalesce(r.n, 0) AS BIGINT) AS record_count, CAST(coalesce(m.n, 0) AS BIGINT) AS malformed_count
FROM delivered_files f
LEFT JOIN (SELECT source_file, count(*) AS n FROM sales_transactions GROUP BY 1) r ON r.source_file = f.file_name
LEFT JOIN (SELECT source_file, count(*) AS n FROM malformed_lines GROUP BY 1) m ON m.source_file = f.file_name
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS record_count,
  CAST(count(DISTINCT (order_date, customer_id, product_name, category, quantity, unit_price,
                       discount_pct, payment_method, region, order_status)) AS BIGINT) AS version_count,
  CAST(count(DISTINCT source_file) AS BIGINT) AS file_count
FROM sales_transactions WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

EXACT_DUPLICATE_RECORDS_SQL = """
SELECT order_id, order_date, customer_id, product_name, category, quantity, unit_price,
  discount_pct, payment_method, region, order_status,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count
FROM sales_transactions
GROUP BY ALL HAVING count(*) >= 2
"""

STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT s.order_id, upper(trim(s.order_status, ' ')) AS status,
    lag(upper(trim(s.order_status, ' '))) OVER (
      PARTITION BY s.order_id ORDER BY f.delivered_at, s.source_file, s.line_no) AS prev_status,
    row_number() OVER (
      PARTITION BY s.order_id ORDER BY f.delivered_at, s.source_file, s.line_no) AS pos
  FROM sales_transactions s JOIN delivered_files f ON f.file_name = s.source_file
  WHERE s.order_id IS NOT NULL)
SELECT prev_status AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM r WHERE pos > 1 GROUP BY 1, 2
"""

LATEST_SILVER_SQL = f"""
SELECT s.* FROM ({PRICED_SILVER_SQL}) s JOIN delivered_files f ON f.file_name = s.source_file
WHERE s.order_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY s.order_id ORDER BY f.delivered_at DESC, s.source_file DESC, s.line_no DESC) = 1
"""

SILVER_LATEST_BY_ORDER_SQL = f"""
SELECT order_id, order_date, customer_id, product_name, category, quantity, unit_price,
  discount_pct, payment_method, region, order_status, gross_amount, net_amount,
  source_file AS _source_file_path
FROM ({LATEST_SILVER_SQL})
"""

GOLD_FROM_LATEST_ORDERS_SQL = _gold_from(LATEST_SILVER_SQL)

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
  customer_id, net_revenue, transactions
FROM (
  SELECT customer_id, CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_revenue,
    CAST(count(*) AS BIGINT) AS transactions
  FROM ({PRICED_SILVER_SQL})
  WHERE order_status = 'COMPLETED' AND customer_id IS NOT NULL
  GROUP BY customer_id)
QUALIFY rank <= 20
ORDER BY rank
"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""
SELECT payment_method, CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_revenue,
  CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(count(*) AS BIGINT) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM ({PRICED_SILVER_SQL}) WHERE order_status = 'COMPLETED'
GROUP BY payment_method ORDER BY net_revenue DESC NULLS LAST
"""

INVALID_ROWS_PER_FILE_SQL = f"""
WITH r AS (
  SELECT source_file,
    CAST(count(*) AS BIGINT) AS record_count,
    CAST(sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_id,
    CAST(sum(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_date,
    CAST(sum(CASE WHEN net_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_net_amount,
    CAST(sum(CASE WHEN quantity <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_quantity,
    CAST(sum(CASE WHEN unit_price <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_unit_price,
    CAST(sum(CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_discount,
    CAST(sum(CASE WHEN net_amount < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_net_amount,
    CAST(sum(CASE WHEN order_id IS NULL OR order_date IS NULL OR net_amount IS NULL OR quantity <= 0
      OR unit_price <= 0 OR discount_pct < 0 OR discount_pct > 100 OR net_amount < 0 THEN 1 ELSE 0 END) AS BIGINT)
      AS flagged_rows
  FROM ({PRICED_SILVER_SQL}) GROUP BY source_file)
SELECT f.file_name, f.environment,
  coalesce(r.record_count, 0) AS record_count, coalesce(r.null_order_id, 0) AS null_order_id,
  coalesce(r.null_order_date, 0) AS null_order_date, coalesce(r.null_net_amount, 0) AS null_net_amount,
  coalesce(r.invalid_quantity, 0) AS invalid_quantity, coalesce(r.invalid_unit_price, 0) AS invalid_unit_price,
  coalesce(r.invalid_discount, 0) AS invalid_discount, coalesce(r.negative_net_amount, 0) AS negative_net_amount,
  coalesce(r.flagged_rows, 0) AS flagged_rows
FROM delivered_files f LEFT JOIN r ON r.source_file = f.file_name
"""

NULL_ORDER_ID_ROWS_SQL = f"""
SELECT source_file, line_no, order_id, order_date, customer_id, product_name, category, quantity,
  unit_price, discount_pct, payment_method, region, order_status, gross_amount, net_amount
FROM ({PRICED_SILVER_SQL}) WHERE order_id IS NULL
"""

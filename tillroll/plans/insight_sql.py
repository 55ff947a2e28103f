"""Reference SQL (DuckDB dialect) for the jobs on returns, baskets, customers, names,
months, resends and corrections, over views named like the tables. The tests compare
these jobs with it."""

from __future__ import annotations

from tillroll.plans.reference_sql import (CLEANED_LINES_WITH_FILE_SQL, CUSTOMER_MEASURES_SQL, FACT_ROWS, FACT_SALES_SQL,
                                          INFER_FILE_DATE_ORDER_SQL, PRODUCT_MEASURES_SQL, PRODUCT_SALES_SUMMARY_SQL)

FIND_SALES_LINES_SQL = f"SELECT * FROM ({FACT_SALES_SQL}) WHERE stock_code = '21984' AND customer_id = 14001"

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM {FACT_ROWS} WHERE NOT is_cancellation AND stock_code IS NOT NULL),
     n AS (SELECT count(DISTINCT invoice_no) AS n FROM b),
     one AS (SELECT stock_code, count(*) AS k FROM b GROUP BY ALL)
SELECT x.stock_code AS antecedent, y.stock_code AS consequent, count(*) AS n_baskets, count(*) / any_value(n) AS support,
       count(*) / any_value(ox.k) AS confidence, count(*) * any_value(n) / (any_value(ox.k) * any_value(oy.k)) AS lift
FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code, n,
     one ox, one oy WHERE ox.stock_code = x.stock_code AND oy.stock_code = y.stock_code
GROUP BY x.stock_code, y.stock_code HAVING count(*) * 1000 >= any_value(n)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS (SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS n_orders,
                  CAST(sum(line_total) AS DECIMAL(18,2)) AS net_revenue
           FROM {FACT_ROWS} WHERE customer_id IS NOT NULL AND NOT is_cancellation GROUP BY customer_id),
s AS (SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
             CAST(1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score FROM c)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM s
"""

PRODUCT_NAME_HISTORY_SQL = """
WITH t AS (SELECT stock_code, invoice_date, arg_max(description, online_retail_stg_id) AS description FROM staged_lines
           WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND regexp_matches(description, '\\S') GROUP BY ALL),
r AS (SELECT *, lag(description) OVER (PARTITION BY stock_code ORDER BY invoice_date) AS before FROM t),
v AS (SELECT stock_code, row_number() OVER w AS version, description, invoice_date AS valid_from,
             lead(invoice_date) OVER w AS valid_to
      FROM r WHERE before IS NULL OR before <> description WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date))
SELECT *, valid_to IS NULL AS is_current FROM v
"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""
WITH l AS (SELECT batch_id, min(loaded_at_utc) AS loaded_at_utc FROM staged_lines GROUP BY batch_id),
m AS (SELECT CAST(year(invoice_date) AS INTEGER) AS invoice_year, CAST(month(invoice_date) AS INTEGER) AS invoice_month, batch_id,
             count(*) AS n_lines, coalesce(sum(line_total) FILTER (NOT is_cancellation), 0) AS revenue_change
      FROM {FACT_ROWS} GROUP BY ALL)
SELECT invoice_year, invoice_month, batch_id, loaded_at_utc, n_lines, revenue_change,
       sum(revenue_change) OVER (PARTITION BY invoice_year, invoice_month ORDER BY loaded_at_utc, batch_id) AS revenue_after
FROM m JOIN l USING (batch_id)
"""

_CONTENT = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total, is_cancellation"
_LOADS = "(SELECT batch_id, min(loaded_at_utc) AS t, count(*) AS batch_lines FROM staged_lines GROUP BY batch_id)"

BATCH_REPLAY_DIFF_SQL = f"""
WITH s AS (SELECT *, first_value(batch_id) OVER w AS source_batch_id, first_value(online_retail_stg_id) OVER w AS source_stg_id
           FROM staged_lines JOIN {_LOADS} USING (batch_id)
           WINDOW w AS (PARTITION BY {_CONTENT} ORDER BY t, batch_id, online_retail_stg_id))
SELECT online_retail_stg_id, batch_id, source_batch_id, source_stg_id, batch_lines,
       count(*) OVER (PARTITION BY batch_id) AS batch_replayed FROM s WHERE batch_id <> source_batch_id
"""

REMOVE_RESENT_LINES_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY {_CONTENT}, batch_id) AS copies FROM staged_lines JOIN {_LOADS} USING (batch_id)),
k AS (SELECT *, first_value(batch_id) OVER (PARTITION BY {_CONTENT} ORDER BY copies DESC, t, batch_id) AS keeper FROM s)
SELECT online_retail_stg_id, batch_id, loaded_at_utc, {_CONTENT} FROM k WHERE batch_id = keeper
"""

_NEWEST = "(SELECT batch_id FROM staged_lines ORDER BY loaded_at_utc DESC, batch_id DESC LIMIT 1)"
_REST = "staged_lines AS MATERIALIZED (SELECT * FROM main.staged_lines WHERE batch_id <> (SELECT batch_id FROM newest))"

ROLL_BACK_STAGING_BATCH_SQL = f"""
WITH before_products AS MATERIALIZED ({PRODUCT_MEASURES_SQL}), before_customers AS MATERIALIZED ({CUSTOMER_MEASURES_SQL}),
newest AS MATERIALIZED {_NEWEST},
hit AS MATERIALIZED (SELECT * FROM staged_lines WHERE batch_id = (SELECT batch_id FROM newest)),
after_products AS (WITH {_REST} SELECT * FROM ({PRODUCT_SALES_SUMMARY_SQL})),
after_customers AS (WITH {_REST} SELECT * FROM ({CUSTOMER_MEASURES_SQL}))
SELECT 'product' AS entity, b.stock_code AS entity_key, if(a.stock_code IS NULL, 'deleted', 'updated') AS change,
       a.latest_description, a.first_invoice_date AS first_date, a.last_invoice_date AS last_date, a.total_invoices AS n_invoices,
       a.total_order_lines AS n_lines, a.net_quantity, a.net_revenue
FROM before_products b LEFT JOIN after_products a USING (stock_code) WHERE b.stock_code IN (SELECT stock_code FROM hit)
UNION ALL
SELECT 'customer', CAST(b.customer_id AS VARCHAR), if(a.customer_id IS NULL, 'deleted', 'updated'), NULL, a.first_order_date,
       a.last_order_date, a.total_orders, a.total_order_lines, a.net_quantity, a.net_revenue
FROM before_customers b LEFT JOIN after_customers a USING (customer_id) WHERE b.customer_id IN (SELECT customer_id FROM hit)
"""

CORRECT_MONTH_FIRST_DATES_SQL = f"""
WITH f AS (SELECT source_file FROM ({INFER_FILE_DATE_ORDER_SQL}) WHERE month_first_only > day_first_only),
c AS (SELECT src_pos, source_file, invoice_no, invoice_date AS trusted_date FROM ({CLEANED_LINES_WITH_FILE_SQL}) WHERE invalid_reasons = ''),
d AS (SELECT c.*, regexp_extract(InvoiceDate, '(\\d+)/(\\d+)/\\d{{4}}', 1) AS a, regexp_extract(InvoiceDate, '(\\d+)/(\\d+)/\\d{{4}}', 2) AS b
      FROM c JOIN invoice_lines_raw USING (src_pos) WHERE c.source_file IN (FROM f) AND InvoiceDate LIKE '%/%')
SELECT src_pos, source_file, invoice_no, trusted_date,
       strptime(concat(year(trusted_date), '-', a, '-', b), '%Y-%m-%d') + (trusted_date - date_trunc('day', trusted_date)) AS corrected_date
FROM d WHERE CAST(a AS INTEGER) <= 12 AND CAST(b AS INTEGER) <= 12 AND CAST(a AS INTEGER) <> CAST(b AS INTEGER)
"""

_AGREED = """SELECT invoice_no, {0} FROM (SELECT invoice_no, {0}, count(*) AS n, sum(count(*)) OVER (PARTITION BY invoice_no) AS every
             FROM c WHERE invalid_reasons = '' GROUP BY invoice_no, {0}) WHERE 2 * n > every"""

RECOVER_REJECTED_RECORDS_SQL = f"""
WITH c AS MATERIALIZED (SELECT * EXCLUDE (source_file) FROM ({CLEANED_LINES_WITH_FILE_SQL})),
d AS ({_AGREED.format("invoice_date")}), g AS ({_AGREED.format("country")})
SELECT src_pos, c.invoice_no, stock_code, description, quantity, coalesce(c.invoice_date, d.invoice_date) AS invoice_date, unit_price,
       customer_id, coalesce(c.country, g.country) AS country, line_total, is_cancellation,
       list_filter([if(c.invoice_date IS NULL, 'invoice_date', NULL), if(c.country IS NULL, 'country', NULL)], lambda x: x IS NOT NULL) AS filled_columns
FROM c LEFT JOIN d USING (invoice_no) LEFT JOIN g USING (invoice_no)
WHERE regexp_full_match(invalid_reasons, '(;?missing_or_invalid_(invoice_date|country))+')
  AND coalesce(c.invoice_date, d.invoice_date) IS NOT NULL AND coalesce(c.country, g.country) IS NOT NULL
"""

"""Reference SQL (DuckDB dialect) stating what the exactly-defined jobs
return, over views named like the tables. The test-suite runs each job on
Spark and the matching statement on DuckDB and compares the rows.

Jobs stamped with a run time, or that estimate, have no statement here.
"""

from __future__ import annotations

from tillroll.functions.text import NA_TOKENS, WHITESPACE

RAW_FIELDS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")

# The trim set and NA tokens as SQL literals.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SLASH = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?"
_ISO = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', {_NA}) THEN NULL ELSE nullif(trim({c}, {_WS}), '') END AS {c}"


def _integral(c: str) -> str:
    d = f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN try_cast({c} AS DECIMAL(38,18)) END"
    return f"CASE WHEN ({d}) = floor({d}) THEN try_cast({d} AS BIGINT) END"


_DATE = (
    f"CASE WHEN regexp_full_match(InvoiceDate, '{_SLASH}') THEN coalesce("
    "try_strptime(InvoiceDate, '%d/%m/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%d/%m/%Y %H:%M'), "
    "try_strptime(InvoiceDate, '%m/%d/%Y %H:%M:%S'), try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) "
    f"WHEN regexp_full_match(InvoiceDate, '{_ISO}') THEN coalesce("
    "try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), try_strptime(InvoiceDate, '%Y-%m-%d %H:%M')) END"
)

CLEANED_LINES_WITH_FILE_SQL = f"""
WITH t AS (
  SELECT src_pos, source_file, {", ".join(_text(c) for c in RAW_FIELDS)}
  FROM invoice_lines_raw
), typed AS (
  SELECT src_pos, source_file,
         upper(InvoiceNo) AS invoice_no,
         upper(StockCode) AS stock_code,
         Description AS description,
         {_integral("Quantity")} AS quantity,
         {_DATE} AS invoice_date,
         CASE WHEN regexp_full_match(UnitPrice, '{_NUMBER}') AND isfinite(try_cast(UnitPrice AS DOUBLE))
              THEN try_cast(UnitPrice AS DOUBLE) END AS unit_price,
         {_integral("CustomerID")} AS customer_id,
         Country AS country
  FROM t
)
SELECT src_pos, source_file, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country,
       round_even(CAST(quantity AS DOUBLE) * unit_price * 100, 0) / 100 AS line_total,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation,
       concat_ws(';',
         CASE WHEN invoice_no IS NULL THEN 'missing_or_invalid_invoice_no' END,
         CASE WHEN stock_code IS NULL THEN 'missing_or_invalid_stock_code' END,
         CASE WHEN quantity IS NULL THEN 'missing_or_invalid_quantity' END,
         CASE WHEN unit_price IS NULL THEN 'missing_or_invalid_unit_price' END,
         CASE WHEN invoice_date IS NULL THEN 'missing_or_invalid_invoice_date' END,
         CASE WHEN country IS NULL THEN 'missing_or_invalid_country' END) AS invalid_reasons
FROM typed
"""

CLEAN_INVOICE_LINES_SQL = f"SELECT * EXCLUDE (source_file) FROM ({CLEANED_LINES_WITH_FILE_SQL})"

BUILD_TRUSTED_SQL = f"SELECT * EXCLUDE (invalid_reasons) FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE invalid_reasons = ''"

REJECTED_LINES_SQL = f"SELECT * FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE invalid_reasons <> ''"

REJECT_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS n_rows
FROM (SELECT unnest(string_split(invalid_reasons, ';')) AS reason FROM ({REJECTED_LINES_SQL}))
GROUP BY reason
"""

REJECT_REASONS_BY_FILE_SQL = f"""
WITH c AS ({CLEANED_LINES_WITH_FILE_SQL}),
reads AS (SELECT source_file, count(*) AS n_read FROM c GROUP BY source_file),
reasons AS (
  SELECT source_file, unnest(string_split(invalid_reasons, ';')) AS reason FROM c WHERE invalid_reasons <> ''
)
SELECT r.source_file, r.reason, count(*) AS n_rows, any_value(reads.n_read) AS n_read
FROM reasons r JOIN reads USING (source_file)
GROUP BY r.source_file, r.reason
"""

FIRST_N_TRUSTED_ROWS_SQL = f"SELECT * FROM ({BUILD_TRUSTED_SQL}) ORDER BY src_pos LIMIT 1000"

RAW_COLUMN_PROFILE_SQL = f"""
WITH r AS (SELECT {", ".join(RAW_FIELDS)} FROM invoice_lines_raw),
long AS (FROM r UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(RAW_FIELDS)})))
SELECT column_name,
       count(*) AS n_rows,
       count_if(value IS NULL) AS n_null,
       count_if(value IN ({_NA})) AS n_na_token,
       count_if(value NOT IN ({_NA}) AND trim(value, {_WS}) = '') AS n_blank,
       count_if(value <> trim(value, {_WS})) AS n_padded,
       count(DISTINCT value) AS n_distinct
FROM long GROUP BY column_name
"""

REPEATED_RAW_RECORDS_SQL = f"""
SELECT min(src_pos) AS first_src_pos, {", ".join(RAW_FIELDS)}, count(*) AS n_copies,
       count(DISTINCT source_file) AS n_files
FROM invoice_lines_raw
GROUP BY {", ".join(RAW_FIELDS)}
HAVING count(*) > 1
"""

INFER_FILE_DATE_ORDER_SQL = f"""
WITH v AS (
  SELECT source_file, trim(InvoiceDate, {_WS}) AS d FROM invoice_lines_raw
), p AS (
  SELECT source_file,
         regexp_matches(d, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') AS is_slash,
         regexp_matches(d, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') AS is_iso,
         try_cast(regexp_extract(d, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})', 1) AS INTEGER) AS a,
         try_cast(regexp_extract(d, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})', 2) AS INTEGER) AS b
  FROM v
), agg AS (
  SELECT source_file,
         count_if(is_slash) AS n_slash,
         count_if(is_slash AND a BETWEEN 13 AND 31 AND b <= 12) AS day_first_only,
         count_if(is_slash AND b > 12 AND a <= 12) AS month_first_only,
         count_if(is_iso) AS n_iso
  FROM p GROUP BY source_file
)
SELECT *, CASE WHEN day_first_only > 0 AND month_first_only > 0 THEN 'mixed'
               WHEN day_first_only > 0 THEN 'day_first'
               WHEN month_first_only > 0 THEN 'month_first'
               WHEN n_slash = 0 AND n_iso > 0 THEN 'iso' ELSE 'unknown' END AS date_order
FROM agg
"""

STOCK_CODE_VARIANTS_SQL = f"""
WITH s AS (
  SELECT upper(trim(StockCode, {_WS})) AS stock_code, StockCode AS spelling, count(*) AS n
  FROM invoice_lines_raw
  WHERE StockCode IS NOT NULL AND StockCode NOT IN ('', {_NA}) AND trim(StockCode, {_WS}) <> ''
  GROUP BY 1, 2
)
SELECT stock_code, count(*) AS n_spellings, list_sort(list(spelling)) AS spellings, CAST(sum(n) AS BIGINT) AS n_lines
FROM s GROUP BY stock_code HAVING count(*) >= 2
"""

# ---- staging ----

FACT_ROWS = """(SELECT * FROM staged_lines WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL
  AND quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL)"""

_NET_QTY = "CAST(sum(CASE WHEN NOT is_cancellation THEN quantity ELSE 0 END) AS BIGINT)"
_NET_REV = "CAST(sum(CASE WHEN NOT is_cancellation THEN line_total ELSE 0 END) AS DECIMAL(18,2))"
_GROSS_REV = "CAST(sum(line_total) AS DECIMAL(18,2))"

FACT_SALES_SQL = f"""
SELECT row_number() OVER (ORDER BY online_retail_stg_id) AS fact_sales_id, invoice_no, stock_code, customer_id,
       country, invoice_date, CAST(invoice_date AS DATE) AS invoice_date_date,
       CAST(year(invoice_date) AS INTEGER) AS invoice_year, CAST(month(invoice_date) AS INTEGER) AS invoice_month,
       CAST(day(invoice_date) AS INTEGER) AS invoice_day, quantity, unit_price, line_total, is_cancellation,
       batch_id, loaded_at_utc
FROM {FACT_ROWS}
"""

LATEST_PRODUCT_DESCRIPTION_SQL = """
SELECT stock_code, description AS latest_description, online_retail_stg_id AS latest_stg_id,
       invoice_date AS latest_invoice_date
FROM (SELECT *, row_number() OVER (PARTITION BY stock_code
                                   ORDER BY invoice_date DESC NULLS LAST, online_retail_stg_id DESC) AS rn
      FROM staged_lines WHERE stock_code IS NOT NULL)
WHERE rn = 1
"""

PRODUCT_MEASURES_SQL = f"""
SELECT stock_code, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       count(DISTINCT invoice_no) AS total_invoices, count(*) AS total_order_lines,
       CAST(sum(quantity) AS BIGINT) AS gross_quantity, {_NET_QTY} AS net_quantity,
       {_GROSS_REV} AS gross_revenue, {_NET_REV} AS net_revenue
FROM {FACT_ROWS} WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

# Without the run-time stamp column, which the caller chooses.
PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY m.stock_code) AS product_summary_id, m.stock_code,
       l.latest_description, first_invoice_date, last_invoice_date, total_invoices, total_order_lines,
       gross_quantity, net_quantity, gross_revenue, net_revenue
FROM ({PRODUCT_MEASURES_SQL}) m LEFT JOIN ({LATEST_PRODUCT_DESCRIPTION_SQL}) l USING (stock_code)
"""

CUSTOMER_MEASURES_SQL = f"""
SELECT customer_id, min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date,
       count(DISTINCT invoice_no) AS total_orders, count(*) AS total_order_lines,
       {_NET_QTY} AS net_quantity, {_NET_REV} AS net_revenue
FROM {FACT_ROWS} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS customer_summary_id, *
FROM ({CUSTOMER_MEASURES_SQL})
"""

TOP_PRODUCTS_BY_NET_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, stock_code) AS INTEGER) AS rank, stock_code,
       latest_description, net_revenue, gross_revenue, total_order_lines
FROM ({PRODUCT_SALES_SUMMARY_SQL})
ORDER BY net_revenue DESC, stock_code LIMIT 20
"""

TOP_CUSTOMERS_BY_NET_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS INTEGER) AS rank, customer_id,
       net_revenue, total_orders, last_order_date
FROM ({CUSTOMER_MEASURES_SQL})
ORDER BY net_revenue DESC, customer_id LIMIT 20
"""

BATCH_ROW_COUNTS_SQL = """
SELECT batch_id, min(loaded_at_utc) AS loaded_at_utc, count(*) AS n_rows,
       min(online_retail_stg_id) AS min_stg_id, max(online_retail_stg_id) AS max_stg_id,
       (SELECT count(*) FROM staged_lines) AS total_rows
FROM staged_lines GROUP BY batch_id
"""

STAGING_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT 'stg_id_not_null' AS constraint_name, count_if(online_retail_stg_id IS NULL) AS n FROM staged_lines
  UNION ALL
  SELECT 'stg_id_unique', coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM staged_lines WHERE online_retail_stg_id IS NOT NULL
    GROUP BY online_retail_stg_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'batch_id_not_null', count_if(batch_id IS NULL) FROM staged_lines
  UNION ALL
  SELECT 'loaded_at_not_null', count_if(loaded_at_utc IS NULL) FROM staged_lines
  UNION ALL
  SELECT 'fact_is_cancellation_not_null', count_if(is_cancellation IS NULL) FROM {FACT_ROWS}
)
SELECT constraint_name, CAST(n AS BIGINT) AS n_violations, n = 0 AS ok FROM v
"""

DUPLICATE_STAGED_LINES_SQL = """
SELECT min(online_retail_stg_id) AS first_stg_id, invoice_no, stock_code, invoice_date, quantity,
       count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches, list_sort(list(DISTINCT batch_id)) AS batch_ids
FROM staged_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         line_total, is_cancellation
HAVING count(*) > 1
"""

LATE_LINES_BY_BATCH_SQL = """
WITH b AS (
  SELECT batch_id, min(loaded_at_utc) AS loaded_at_utc, count(*) AS n_rows, max(invoice_date) AS max_date
  FROM staged_lines GROUP BY batch_id
), m AS (
  SELECT *, max(max_date) OVER (ORDER BY loaded_at_utc, batch_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM b
)
SELECT m.batch_id, m.loaded_at_utc, m.n_rows,
       (SELECT count(*) FROM staged_lines s WHERE s.batch_id = m.batch_id AND s.invoice_date < m.high_mark) AS n_late,
       m.high_mark,
       (SELECT min(invoice_date) FROM staged_lines s WHERE s.batch_id = m.batch_id
          AND s.invoice_date < m.high_mark) AS oldest_late
FROM m
"""

MONTHLY_SALES_BY_COUNTRY_SQL = f"""
SELECT CAST(year(invoice_date) AS INTEGER) AS invoice_year, CAST(month(invoice_date) AS INTEGER) AS invoice_month,
       country, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, {_GROSS_REV} AS gross_revenue, {_NET_REV} AS net_revenue
FROM {FACT_ROWS} GROUP BY 1, 2, 3
"""

MONTHLY_PRODUCT_SALES_SQL = f"""
SELECT stock_code, CAST(year(invoice_date) AS INTEGER) AS invoice_year,
       CAST(month(invoice_date) AS INTEGER) AS invoice_month, count(*) AS n_lines,
       count(DISTINCT invoice_no) AS n_invoices, CAST(sum(quantity) AS BIGINT) AS gross_quantity,
       {_NET_QTY} AS net_quantity, {_GROSS_REV} AS gross_revenue, {_NET_REV} AS net_revenue
FROM {FACT_ROWS} WHERE stock_code IS NOT NULL GROUP BY 1, 2, 3
"""

COUNTRY_SALES_SUMMARY_SQL = f"""
SELECT country, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, count_if(customer_id IS NULL) AS anonymous_lines,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       {_GROSS_REV} AS gross_revenue, {_NET_REV} AS net_revenue
FROM {FACT_ROWS} GROUP BY country
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_GROSS_REV} AS invoice_total, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id,
       count(DISTINCT customer_id) AS n_customers, min(country) AS country,
       coalesce(bool_or(is_cancellation), false) AS is_cancellation
FROM {FACT_ROWS} GROUP BY invoice_no
"""

CANCELLATION_RATE_BY_PRODUCT_SQL = f"""
SELECT stock_code, count(*) AS n_lines, count_if(is_cancellation) AS n_cancel_lines,
       count_if(is_cancellation) / count(*) AS cancel_rate,
       CAST(coalesce(sum(CASE WHEN is_cancellation THEN quantity END), 0) AS BIGINT) AS cancelled_quantity,
       CAST(coalesce(sum(CASE WHEN is_cancellation THEN line_total END), 0) AS DECIMAL(18,2)) AS cancelled_revenue
FROM {FACT_ROWS} WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT stock_code, unit_price, min(invoice_date) AS first_seen, max(invoice_date) AS last_seen,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM {FACT_ROWS} WHERE stock_code IS NOT NULL AND NOT is_cancellation GROUP BY stock_code, unit_price
"""

DESCRIPTION_VARIANTS_PER_PRODUCT_SQL = f"""
WITH r AS (
  SELECT stock_code, upper(trim(description, {_WS})) AS v
  FROM staged_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL
)
SELECT stock_code, count(DISTINCT v) FILTER (WHERE v <> '') AS n_variants,
       list_sort(list(DISTINCT v) FILTER (WHERE v <> '')) AS variants, count(*) AS n_lines
FROM r GROUP BY stock_code
HAVING count(DISTINCT v) FILTER (WHERE v <> '') >= 2
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
SELECT customer_id, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
       count(DISTINCT country) AS n_countries, count(*) AS n_lines
FROM {FACT_ROWS} WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT country) >= 2
"""

CUSTOMER_COHORT_REVENUE_SQL = f"""
WITH f AS (SELECT *, date_trunc('month', invoice_date) AS m FROM {FACT_ROWS} WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM f GROUP BY customer_id)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, strftime(f.m, '%Y-%m') AS activity_month,
       CAST(datediff('month', c.cohort, f.m) AS INTEGER) AS months_since,
       count(DISTINCT f.customer_id) AS n_customers,
       CAST(sum(CASE WHEN NOT f.is_cancellation THEN f.line_total ELSE 0 END) AS DECIMAL(18,2)) AS net_revenue
FROM f JOIN c USING (customer_id)
GROUP BY c.cohort, f.m
"""

DAILY_SALES_SQL = f"""
SELECT CAST(invoice_date AS DATE) AS invoice_date_date, count(DISTINCT invoice_no) AS n_invoices,
       count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT invoice_no) FILTER (WHERE is_cancellation) AS n_cancel_invoices,
       {_GROSS_REV} AS gross_revenue, {_NET_REV} AS net_revenue
FROM {FACT_ROWS} GROUP BY 1
"""

CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL = f"""
SELECT customer_id, max(invoice_date) AS last_order_date,
       CAST(datediff('day', CAST(max(invoice_date) AS DATE),
                     (SELECT max(CAST(invoice_date AS DATE)) FROM {FACT_ROWS})) AS INTEGER) AS recency_days,
       count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS frequency,
       {_NET_REV} AS monetary
FROM {FACT_ROWS} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RECONCILE_LAYER_TOTALS_SQL = f"""
WITH p AS ({PRODUCT_MEASURES_SQL}), c AS ({CUSTOMER_MEASURES_SQL}),
fp AS (SELECT count(*) AS l, {_NET_QTY} AS q, {_NET_REV} AS r FROM {FACT_ROWS} WHERE stock_code IS NOT NULL),
fc AS (SELECT count(*) AS l, {_NET_QTY} AS q, {_NET_REV} AS r FROM {FACT_ROWS} WHERE customer_id IS NOT NULL),
sp AS (SELECT sum(total_order_lines) AS l, sum(net_quantity) AS q, sum(net_revenue) AS r FROM p),
sc AS (SELECT sum(total_order_lines) AS l, sum(net_quantity) AS q, sum(net_revenue) AS r FROM c),
t AS (
  SELECT 'order_lines' AS measure, fp.l AS a, sp.l AS b, fc.l AS c, sc.l AS d FROM fp, sp, fc, sc
  UNION ALL SELECT 'net_quantity', fp.q, sp.q, fc.q, sc.q FROM fp, sp, fc, sc
  UNION ALL SELECT 'net_revenue', fp.r, sp.r, fc.r, sc.r FROM fp, sp, fc, sc
)
SELECT measure, CAST(a AS DECIMAL(38,2)) AS fact_products, CAST(b AS DECIMAL(38,2)) AS summary_products,
       CAST(c AS DECIMAL(38,2)) AS fact_customers, CAST(d AS DECIMAL(38,2)) AS summary_customers,
       coalesce(a = b AND c = d, false) AS ok
FROM t
"""

# ---- check history ----

_OBSERVED = (f"CASE WHEN trim(observed_value, {_WS}) = 'true' THEN 1.0 "
             f"WHEN trim(observed_value, {_WS}) = 'false' THEN 0.0 "
             f"WHEN regexp_full_match(trim(observed_value, {_WS}), '{_NUMBER}') "
             f"AND isfinite(try_cast(trim(observed_value, {_WS}) AS DOUBLE)) "
             f"THEN try_cast(trim(observed_value, {_WS}) AS DOUBLE) END")

EVALUATE_CHECK_HISTORY_SQL = f"""
WITH one AS (SELECT * FROM check_history QUALIFY row_number() OVER (PARTITION BY run_id, position) = 1),
o AS (SELECT *, {_OBSERVED} AS observed FROM one)
SELECT run_id, position, name, severity, observed,
       coalesce(error IS NULL AND observed IS NOT NULL AND CASE operator
         WHEN '>' THEN observed > rule_value WHEN '>=' THEN observed >= rule_value
         WHEN '<' THEN observed < rule_value WHEN '<=' THEN observed <= rule_value
         WHEN '==' THEN observed = rule_value WHEN '!=' THEN observed <> rule_value ELSE false END, false) AS passed
FROM o
"""

CHECK_HISTORY_ROLLUP_SQL = f"""
WITH e AS (SELECT e.*, h.generated_at_utc FROM ({EVALUATE_CHECK_HISTORY_SQL}) e
           JOIN (SELECT DISTINCT run_id, generated_at_utc FROM check_history) h USING (run_id)),
r AS (
  SELECT run_id, min(generated_at_utc) AS generated_at_utc, count(*) AS total_checks,
         count_if(passed) AS passed_checks, count_if(NOT passed) AS failed_checks,
         count_if(NOT passed AND severity = 'critical') AS critical_failed,
         count_if(NOT passed AND severity = 'warning') AS warning_failed
  FROM e GROUP BY run_id
)
SELECT *, CASE WHEN critical_failed > 0 THEN 'FAIL' WHEN warning_failed > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM r
"""

CHECK_FAILURE_STREAKS_SQL = f"""
WITH e AS (SELECT e.*, h.generated_at_utc FROM ({EVALUATE_CHECK_HISTORY_SQL}) e
           JOIN (SELECT DISTINCT run_id, generated_at_utc FROM check_history) h USING (run_id)),
per_run AS (SELECT name, run_id, min(generated_at_utc) AS ts, bool_or(NOT passed) AS failed
            FROM e GROUP BY name, run_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts, run_id) AS rn,
         row_number() OVER (PARTITION BY name ORDER BY ts, run_id)
           - row_number() OVER (PARTITION BY name, failed ORDER BY ts, run_id) AS island,
         count(*) OVER (PARTITION BY name) AS n
  FROM per_run
),
islands AS (SELECT name, island, count(*) AS len, max(rn) AS end_rn, any_value(n) AS n
            FROM ranked WHERE failed GROUP BY name, island)
SELECT r.name, count(*) AS n_runs, count_if(r.failed) AS n_failed,
       max(CASE WHEN r.failed THEN r.ts END) AS last_failed_at,
       coalesce((SELECT max(len) FROM islands i WHERE i.name = r.name), 0) AS longest_streak,
       coalesce((SELECT max(len) FROM islands i WHERE i.name = r.name AND i.end_rn = i.n), 0) AS current_streak
FROM ranked r GROUP BY r.name
"""

# ---- export files ----

FINGERPRINT_EXPORTS_SQL = """
SELECT file_name, sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM export_files
"""

DUPLICATE_EXPORT_FILES_SQL = """
SELECT sha256(content) AS sha256, count(*) AS n_files, list_sort(list(file_name)) AS file_names,
       min(received_at) AS first_received
FROM export_files GROUP BY 1 HAVING count(*) >= 2
"""

# ---- quality checks; {run_time} is the run's UTC wall time as 'yyyy-MM-dd HH:mm:ss' ----

_GAP = "abs(line_total - round(CAST(quantity AS DECIMAL(20,0)) * unit_price, 2)) > 0.01"

STAGING_CHECK_VALUES_SQL_TEMPLATE = f"""
SELECT 'staging_has_rows' AS name, CAST(count(*) AS DOUBLE) AS observed_value FROM staged_lines
UNION ALL SELECT 'staging_critical_fields_not_null', count_if(invoice_no IS NULL OR invoice_date IS NULL
  OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL OR country IS NULL OR is_cancellation IS NULL)
  FROM staged_lines
UNION ALL SELECT 'staging_line_total_consistency', count_if(quantity IS NULL OR unit_price IS NULL
  OR line_total IS NULL OR {_GAP}) FROM staged_lines
UNION ALL SELECT 'staging_invoice_date_out_of_reasonable_range', count_if(invoice_date < TIMESTAMP '2005-01-01'
  OR invoice_date > TIMESTAMP '{{run_time}}' + INTERVAL 1 DAY) FROM staged_lines
UNION ALL SELECT 'staging_negative_unit_price', count_if(unit_price < 0) FROM staged_lines
UNION ALL SELECT 'staging_negative_quantity_not_cancellation', count_if(quantity < 0 AND NOT is_cancellation)
  FROM staged_lines
"""

ANALYTICS_CHECK_VALUES_SQL = f"""
WITH f AS {FACT_ROWS}, p AS ({PRODUCT_MEASURES_SQL}), c AS ({CUSTOMER_MEASURES_SQL})
SELECT 'analytics_fact_sales_has_rows' AS name, CAST(count(*) AS DOUBLE) AS observed_value FROM f
UNION ALL SELECT 'analytics_fact_sales_critical_fields_not_null', count_if(invoice_no IS NULL
  OR invoice_date IS NULL OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL
  OR CAST(invoice_date AS DATE) IS NULL OR is_cancellation IS NULL) FROM f
UNION ALL SELECT 'analytics_fact_sales_line_total_consistency', count_if({_GAP}) FROM f
UNION ALL SELECT 'staging_fact_sales_row_count_difference',
  (SELECT count(*) FROM staged_lines) - (SELECT count(*) FROM f)
UNION ALL SELECT 'product_summary_has_rows', count(*) FROM p
UNION ALL SELECT 'product_summary_unique_stock_code',
  (SELECT count(*) FROM (SELECT stock_code FROM p GROUP BY stock_code HAVING count(*) > 1))
UNION ALL SELECT 'customer_summary_unique_customer_id',
  (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'product_summary_covers_fact_sales_stock_codes',
  (SELECT count(DISTINCT stock_code) FROM f WHERE stock_code IS NOT NULL
     AND stock_code NOT IN (SELECT stock_code FROM p))
UNION ALL SELECT 'customer_summary_covers_fact_sales_customers',
  (SELECT count(DISTINCT customer_id) FROM f WHERE customer_id IS NOT NULL
     AND customer_id NOT IN (SELECT customer_id FROM c))
UNION ALL SELECT 'customer_summary_has_rows', count(*) FROM c
"""

# Query name -> statement, for every job whose whole output is fixed.
REFERENCE_SQL: dict[str, str] = {
    "clean_invoice_lines": CLEAN_INVOICE_LINES_SQL,
    "build_trusted": BUILD_TRUSTED_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "reject_reasons_by_file": REJECT_REASONS_BY_FILE_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "first_n_trusted_rows": FIRST_N_TRUSTED_ROWS_SQL,
    "repeated_raw_records": REPEATED_RAW_RECORDS_SQL,
    "infer_file_date_order": INFER_FILE_DATE_ORDER_SQL,
    "stock_code_variants": STOCK_CODE_VARIANTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "latest_product_description": LATEST_PRODUCT_DESCRIPTION_SQL,
    "top_products_by_net_revenue": TOP_PRODUCTS_BY_NET_REVENUE_SQL,
    "top_customers_by_net_revenue": TOP_CUSTOMERS_BY_NET_REVENUE_SQL,
    "batch_row_counts": BATCH_ROW_COUNTS_SQL,
    "staging_constraint_violations": STAGING_CONSTRAINT_VIOLATIONS_SQL,
    "duplicate_staged_lines": DUPLICATE_STAGED_LINES_SQL,
    "late_lines_by_batch": LATE_LINES_BY_BATCH_SQL,
    "monthly_sales_by_country": MONTHLY_SALES_BY_COUNTRY_SQL,
    "monthly_product_sales": MONTHLY_PRODUCT_SALES_SQL,
    "country_sales_summary": COUNTRY_SALES_SUMMARY_SQL,
    "invoice_totals": INVOICE_TOTALS_SQL,
    "cancellation_rate_by_product": CANCELLATION_RATE_BY_PRODUCT_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "description_variants_per_product": DESCRIPTION_VARIANTS_PER_PRODUCT_SQL,
    "customer_country_conflicts": CUSTOMER_COUNTRY_CONFLICTS_SQL,
    "customer_cohort_revenue": CUSTOMER_COHORT_REVENUE_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "customer_recency_frequency_value": CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL,
    "reconcile_layer_totals": RECONCILE_LAYER_TOTALS_SQL,
    "evaluate_check_history": EVALUATE_CHECK_HISTORY_SQL,
    "check_history_rollup": CHECK_HISTORY_ROLLUP_SQL,
    "check_failure_streaks": CHECK_FAILURE_STREAKS_SQL,
}

# Jobs compared after dropping their run-time stamp column.
STAMPED_REFERENCE_SQL: dict[str, tuple[str, str]] = {
    "product_sales_summary": (PRODUCT_SALES_SUMMARY_SQL, "updated_at_utc"),
    "customer_sales_summary": (CUSTOMER_SALES_SUMMARY_SQL, "updated_at_utc"),
}

"""Reference SQL (DuckDB dialect) stating what several reports return.

Each constant runs over views named after the tables (``retail_lines``,
``load_runs``, ...) and is used by the test suite to check the Spark plans.
The fragments below spell out the cleaning and fingerprint rules once.
"""

# White-space run of any Unicode space, collapsed to one space before trimming.
_WS = r"'[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'"


def _clean(col: str) -> str:
    # Full upper-casing turns the German sharp s into SS.
    return f"coalesce(upper(replace(trim(regexp_replace({col}, {_WS}, ' ', 'g')), 'ß', 'SS')), '')"


def _price(col: str) -> str:
    return f"regexp_replace(regexp_replace(CAST({col} AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '\\.$', '.0')"


def _hash(inv: str, stock: str, desc: str, country: str, sep: str = "|") -> str:
    parts = [
        inv, stock, desc, "coalesce(CAST(quantity AS VARCHAR), '')",
        "coalesce(strftime(invoicedate, '%Y-%m-%d %H:%M'), '')",
        f"coalesce({_price('unitprice')}, '')",
        "coalesce(CAST(customerid AS VARCHAR), '')", country,
    ]
    return f"md5(concat_ws('{sep}', {', '.join(parts)}))"


_KEPT = (
    "invoiceno IS NOT NULL AND NOT starts_with(invoiceno, 'C') AND quantity > 0 "
    "AND customerid IS NOT NULL AND quantity * unitprice > 0"
)

_CLEAN_ROWS = f"""
  SELECT {_clean('invoiceno')} AS invoiceno, {_clean('stockcode')} AS stockcode,
         {_clean('description')} AS description, quantity, invoicedate, unitprice, customerid,
         {_clean('country')} AS country, extract_id
  FROM retail_lines WHERE {_KEPT}
"""

STAGING_CLEAN_SQL = f"""
WITH c AS ({_CLEAN_ROWS}),
h AS (SELECT *, quantity * unitprice AS revenue,
             {_hash('invoiceno', 'stockcode', 'description', 'country')} AS row_hash FROM c)
SELECT min(invoiceno) AS invoiceno, min(stockcode) AS stockcode, min(description) AS description,
       min(quantity) AS quantity, min(invoicedate) AS invoicedate, min(unitprice) AS unitprice,
       min(customerid) AS customerid, min(country) AS country, min(revenue) AS revenue, row_hash
FROM h GROUP BY row_hash
"""

WAREHOUSE_FULL_LOAD_SQL = f"""
SELECT row_hash, invoiceno, stockcode, description, quantity, invoicedate,
       CAST(unitprice AS DECIMAL(12,4)) AS unitprice, customerid, country,
       CAST(revenue AS DECIMAL(14,2)) AS revenue
FROM ({STAGING_CLEAN_SQL})
"""

DAILY_SALES_MART_SQL = f"""
SELECT CAST(invoicedate AS DATE) AS order_date, count(DISTINCT invoiceno) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM ({WAREHOUSE_FULL_LOAD_SQL}) GROUP BY 1 ORDER BY 1
"""

ORDER_ROLLUP_SQL = f"""
SELECT customerid, invoiceno, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(18,2)) AS order_value,
       min(invoicedate) AS order_time, CAST(min(invoicedate) AS DATE) AS order_date
FROM ({WAREHOUSE_FULL_LOAD_SQL}) GROUP BY customerid, invoiceno
"""

INTER_ORDER_GAPS_SQL = f"""
WITH o AS ({ORDER_ROLLUP_SQL}),
g AS (SELECT customerid, order_time,
             lag(order_time) OVER (PARTITION BY customerid ORDER BY order_time) AS prev_order_time FROM o)
SELECT customerid, order_time, prev_order_time,
       CAST(date_part('day', order_time - prev_order_time) AS BIGINT) AS gap_days FROM g
"""

REJECTED_LINES_BY_REASON_SQL = """
SELECT *, CASE
    WHEN invoiceno IS NULL THEN 'missing_invoice'
    WHEN starts_with(invoiceno, 'C') THEN 'cancelled'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN customerid IS NULL THEN 'missing_customer'
    ELSE 'bad_revenue' END AS reason
FROM retail_lines
WHERE NOT coalesce(invoiceno IS NOT NULL AND NOT starts_with(invoiceno, 'C') AND quantity > 0
                   AND customerid IS NOT NULL AND quantity * unitprice > 0, false)
"""

DUPLICATE_LINE_GROUPS_SQL = f"""
WITH c AS ({_CLEAN_ROWS}),
h AS (SELECT *, {_hash('invoiceno', 'stockcode', 'description', 'country')} AS row_hash FROM c)
SELECT row_hash, count(*) AS copies, count(DISTINCT extract_id) AS extracts,
       min(extract_id) AS first_extract, max(extract_id) AS last_extract
FROM h GROUP BY row_hash HAVING count(*) >= 2
"""

QUALITY_GATE_SQL = f"""
WITH s AS ({STAGING_CLEAN_SQL}),
a AS (SELECT
  count(*) FILTER (WHERE invoiceno IS NULL) AS null_invoiceno,
  count(*) FILTER (WHERE stockcode IS NULL) AS null_stockcode,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE invoicedate IS NULL) AS null_invoicedate,
  count(*) FILTER (WHERE unitprice IS NULL) AS null_unitprice,
  count(*) FILTER (WHERE customerid IS NULL) AS null_customerid,
  count(*) FILTER (WHERE country IS NULL) AS null_country,
  count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
  count(*) FILTER (WHERE row_hash IS NULL) AS null_row_hash,
  (SELECT count(*) FROM (SELECT row_hash FROM s GROUP BY row_hash HAVING count(*) > 1)) AS duplicate_row_hash,
  count(*) FILTER (WHERE quantity <= 0) AS quantity_nonpositive,
  count(*) FILTER (WHERE revenue <= 0) AS revenue_nonpositive,
  count(*) FILTER (WHERE unitprice < 0) AS unitprice_negative
FROM s)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM a UNPIVOT (violations FOR "check" IN (
  null_invoiceno, null_stockcode, null_quantity, null_invoicedate, null_unitprice, null_customerid,
  null_country, null_revenue, null_row_hash, duplicate_row_hash, quantity_nonpositive,
  revenue_nonpositive, unitprice_negative))
"""

_RAW_DIGEST = (
    "md5(concat_ws('||', coalesce(trim(invoiceno), ''), coalesce(trim(stockcode), ''), "
    "coalesce(trim(description), ''), coalesce(CAST(quantity AS VARCHAR), ''), "
    "coalesce(strftime(invoicedate, '%Y-%m-%d %H:%M:%S'), ''), "
    f"coalesce({_price('unitprice')}, ''), coalesce(CAST(customerid AS VARCHAR), ''), "
    "coalesce(trim(country), '')))"
)

HISTORY_FINGERPRINT_SQL = f"""
WITH b AS (SELECT max(invoicedate) AS boundary FROM retail_lines),
w AS (SELECT {_RAW_DIGEST} AS d FROM retail_lines, b
      WHERE invoicedate >= boundary - INTERVAL 30 DAY AND invoicedate < boundary)
SELECT (SELECT boundary FROM b) AS boundary, count(*) AS rows_in_window,
       CASE WHEN count(*) > 0 THEN md5(string_agg(d, '' ORDER BY d)) END AS fingerprint
FROM w
"""

SNAPSHOT_BOUNDARIES_SQL = f"""
WITH e AS (SELECT extract_id, count(*) AS n, max(invoicedate) AS mx,
                  max(invoicedate) FILTER (WHERE {_KEPT}) AS mc
           FROM retail_lines GROUP BY extract_id)
SELECT extract_id,
       CAST(sum(n) OVER (ORDER BY extract_id) AS BIGINT) AS snapshot_rows,
       max(mx) OVER (ORDER BY extract_id) AS boundary,
       max(mc) OVER (ORDER BY extract_id) AS clean_watermark
FROM e
"""

RESTATEMENT_CHECK_SQL = """
WITH e AS (SELECT extract_id, max(invoicedate) AS mx FROM retail_lines GROUP BY extract_id),
p AS (SELECT extract_id, max(mx) OVER (ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_boundary,
             row_number() OVER (ORDER BY extract_id) AS k FROM e)
SELECT p.extract_id, p.prev_boundary,
       CAST(count(r.invoicedate) FILTER (WHERE r.invoicedate >= p.prev_boundary - INTERVAL 30 DAY
                                       AND r.invoicedate < p.prev_boundary) AS BIGINT) AS window_rows_added,
       (count(r.invoicedate) FILTER (WHERE r.invoicedate >= p.prev_boundary - INTERVAL 30 DAY
                                   AND r.invoicedate < p.prev_boundary) > 0) OR p.prev_boundary IS NULL AS restated
FROM p JOIN retail_lines r ON r.extract_id = p.extract_id
WHERE p.k > 1
GROUP BY p.extract_id, p.prev_boundary
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT extract_id, max(invoicedate) AS mx FROM retail_lines GROUP BY extract_id),
p AS (SELECT extract_id, max(mx) OVER (ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_boundary FROM e)
SELECT p.extract_id, count(*) AS rows, p.prev_boundary,
  count(*) FILTER (WHERE r.invoicedate < p.prev_boundary) AS late_rows,
  count(*) FILTER (WHERE r.invoicedate < p.prev_boundary AND r.invoicedate >= p.prev_boundary - INTERVAL 30 DAY) AS late_in_window,
  count(*) FILTER (WHERE r.invoicedate < p.prev_boundary - INTERVAL 30 DAY) AS late_before_window,
  CAST(date_part('day', p.prev_boundary - min(r.invoicedate) FILTER (WHERE r.invoicedate < p.prev_boundary)) AS BIGINT) AS max_late_days
FROM p JOIN retail_lines r ON r.extract_id = p.extract_id
GROUP BY p.extract_id, p.prev_boundary
"""

LATEST_LOAD_STATE_SQL = """
WITH ok AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY finished_at DESC, run_id DESC) AS rk
            FROM load_runs WHERE status = 'success' AND finished_at IS NOT NULL)
SELECT j.job_name, ok.run_id, ok.finished_at, ok.watermark_value, ok.boundary_date, ok.historical_hash
FROM (SELECT DISTINCT job_name FROM load_runs) j LEFT JOIN ok ON ok.job_name = j.job_name AND ok.rk = 1
"""

LOAD_RUN_SUMMARY_SQL = """
SELECT job_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) FILTER (WHERE status = 'failed') AS failures,
  count(*) FILTER (WHERE status = 'running') AS running,
  max(finished_at) FILTER (WHERE status = 'success') AS last_success_at,
  CAST(coalesce(sum(coalesce(rows_loaded_to_dwh, 0)) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_loaded,
  CAST(coalesce(sum(coalesce(rows_skipped_in_dwh, 0)) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_skipped,
  avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_duration_s
FROM load_runs GROUP BY job_name
"""

ACTIVE_MODEL_SQL = """
SELECT model_name, model_id, model_version, model_path, threshold, roc_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) AS rk
  FROM model_registry WHERE roc_auc >= 0.7) WHERE rk = 1
"""

MODEL_PROMOTION_REPLAY_SQL = """
WITH r AS (SELECT *, coalesce(roc_auc >= 0.7, false) AS passed FROM model_registry)
SELECT model_id, model_name, model_version, passed,
  CAST(max(CASE WHEN passed THEN model_version END) OVER (PARTITION BY model_name ORDER BY model_version
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS active_version_after,
  coalesce(passed AND model_version = max(CASE WHEN passed THEN model_version END) OVER (PARTITION BY model_name), false) AS is_active_now
FROM r
"""

FILE_CHANGE_DETECTION_SQL = """
WITH o AS (SELECT file_id, source_name, lower(sha256) AS d,
  lag(file_id) OVER (PARTITION BY source_name ORDER BY landed_at, file_id) AS previous_file_id,
  lag(lower(sha256)) OVER (PARTITION BY source_name ORDER BY landed_at, file_id) AS prev_d
  FROM landed_files)
SELECT file_id, source_name, previous_file_id,
  CASE WHEN previous_file_id IS NULL THEN 'new' WHEN d = prev_d THEN 'unchanged' ELSE 'changed' END AS status,
  NOT (previous_file_id IS NOT NULL AND d = prev_d) AS keep
FROM o
"""

SCORE_HISTORY_DEDUP_SQL = """
SELECT run_id, customerid, model_id, probability, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, customerid ORDER BY scored_at DESC, probability DESC) AS rk
  FROM score_history) WHERE rk = 1
"""

SEGMENT_ASSIGNMENT_SQL = f"""
SELECT s.run_id, s.customerid, s.model_id, s.probability,
  CASE WHEN m.threshold IS NOT NULL AND m.threshold BETWEEN 0 AND 1
       THEN CAST(s.probability >= m.threshold AS INTEGER) END AS prediction,
  CASE WHEN s.probability >= 0.7 THEN 'high' WHEN s.probability >= 0.4 THEN 'medium' ELSE 'low' END AS segment
FROM ({SCORE_HISTORY_DEDUP_SQL}) s LEFT JOIN model_registry m ON m.model_id = s.model_id
"""

SCORING_RUN_SUMMARY_SQL = f"""
WITH a AS ({SEGMENT_ASSIGNMENT_SQL}), d AS ({SCORE_HISTORY_DEDUP_SQL})
SELECT a.run_id, min(a.model_id) AS model_id, count(*) AS rows_count, min(probability) AS min_probability,
  max(probability) AS max_probability, avg(probability) AS mean_probability,
  count(*) FILTER (WHERE prediction = 1) AS predicted_1, count(*) FILTER (WHERE prediction = 0) AS predicted_0,
  (SELECT min(scored_at) FROM d WHERE d.run_id = a.run_id) AS started_at
FROM a GROUP BY a.run_id
"""


def _features_sql(f_start: int, f_end: int, recency_to: str, stored_types: bool) -> str:
    anchor = "C" if recency_to == "cutoff" else "M"
    if stored_types:
        avg30 = "CAST((2 * CAST(f3 * 100 AS HUGEINT) + f1) // (2 * f1) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))"
        avg_life = "CAST((2 * CAST(f13 * 100 AS HUGEINT) + f12) // (2 * f12) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))"
        gap = ("CASE WHEN coalesce(gap_n, 0) > 0 THEN CAST((2 * CAST(gap_sum AS HUGEINT) * 100 + gap_n) // (2 * gap_n) "
               "AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) ELSE 0 END")
        ratio = "CAST((2 * CAST(f2 AS HUGEINT) * 10000 + f1) // (2 * f1) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4))"
        avg30, avg_life = f"CAST({avg30} AS DECIMAL(14,2))", f"CAST({avg_life} AS DECIMAL(14,2))"
        gap, ratio = f"CAST({gap} AS DECIMAL(10,2))", f"CAST({ratio} AS DECIMAL(10,4))"
    else:
        avg30 = "CAST(f3 AS DOUBLE) / f1"
        avg_life = "CAST(f13 AS DOUBLE) / f12"
        gap = "CASE WHEN coalesce(gap_n, 0) > 0 THEN CAST(gap_sum AS DOUBLE) / gap_n ELSE 0.0 END"
        ratio = "CAST(f2 AS DOUBLE) / f1"
    return f"""
WITH wh AS ({WAREHOUSE_FULL_LOAD_SQL}),
b AS (SELECT M, M - INTERVAL {f_end} DAY AS C, M - INTERVAL {f_start} DAY AS WS,
             M - INTERVAL {f_end} DAY - INTERVAL 7 DAY AS WK FROM (SELECT max(invoicedate) AS M FROM wh)),
l AS (SELECT wh.*, invoicedate >= WS AS in_w, invoicedate >= WK AS in_week FROM wh, b WHERE invoicedate < C),
o AS (SELECT customerid, invoiceno, sum(revenue) AS life_value, min(invoicedate) AS life_first,
             sum(revenue) FILTER (WHERE in_w) AS w_value, min(invoicedate) FILTER (WHERE in_w) AS w_time,
             max(invoicedate) FILTER (WHERE in_w) AS w_last, bool_or(in_week) AS has_week
      FROM l GROUP BY customerid, invoiceno),
c AS (SELECT customerid, count(w_value) AS f1, count(*) FILTER (WHERE has_week) AS f2, sum(w_value) AS f3,
             stddev_samp(CAST(w_value AS DOUBLE)) AS f9, count(*) AS f12, sum(life_value) AS f13,
             max(w_last) AS last_w, min(life_first) AS first_life
      FROM o GROUP BY customerid HAVING count(w_value) > 0),
ls AS (SELECT customerid, count(DISTINCT stockcode) FILTER (WHERE in_w) AS f5,
              count(DISTINCT CAST(invoicedate AS DATE)) FILTER (WHERE in_w) AS f6,
              count(DISTINCT CAST(invoicedate AS DATE)) FILTER (WHERE in_week) AS f7
       FROM l GROUP BY customerid),
g AS (SELECT customerid, sum(gap) AS gap_sum, count(gap) AS gap_n FROM (
        SELECT customerid, date_part('day', w_time - lag(w_time) OVER (PARTITION BY customerid ORDER BY w_time)) AS gap
        FROM o WHERE w_time IS NOT NULL) GROUP BY customerid)
SELECT c.customerid, CAST(f1 AS INTEGER) AS orders_count_30, CAST(f2 AS INTEGER) AS orders_count_7,
       CAST(f3 AS DECIMAL(14,2)) AS total_spent_30, {avg30} AS avg_order_30,
       CAST(f5 AS INTEGER) AS unique_products_30, CAST(f6 AS INTEGER) AS active_days_30,
       CAST(coalesce(f7, 0) AS INTEGER) AS active_days_7,
       CAST(date_part('day', {anchor} - last_w) AS INTEGER) AS days_since_last_order,
       CAST(coalesce(f9, 0) AS DECIMAL(14,2)) AS std_order_value, {gap} AS avg_days_between_orders,
       CAST(date_part('day', C - first_life) AS INTEGER) AS customer_lifetime_days,
       CAST(f12 AS INTEGER) AS total_orders_count, CAST(f13 AS DECIMAL(14,2)) AS total_spent_lifetime,
       {avg_life} AS avg_order_lifetime, {ratio} AS order_frequency_ratio
FROM c JOIN ls USING (customerid) LEFT JOIN g USING (customerid), b
"""


def _buyers_sql(lo: str, hi: str) -> str:
    return f"""SELECT DISTINCT customerid FROM ({WAREHOUSE_FULL_LOAD_SQL}) w,
      (SELECT max(invoicedate) AS M FROM ({WAREHOUSE_FULL_LOAD_SQL})) m
      WHERE invoicedate >= {lo} AND invoicedate < {hi}"""


def _labelled_sql(features: str, lo: str, hi: str) -> str:
    return f"""
SELECT f.*, CAST(CASE WHEN b.customerid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS target
FROM ({features}) f LEFT JOIN ({_buyers_sql(lo, hi)}) b ON b.customerid = f.customerid
"""


CUSTOMER_FEATURES_SNAPSHOT_SQL = _features_sql(60, 30, "cutoff", True)
SCORING_FEATURES_SQL = _features_sql(60, 30, "max", False)
TRAINING_SET_SQL = _labelled_sql(
    _features_sql(120, 90, "max", False), "M - INTERVAL 90 DAY", "M - INTERVAL 60 DAY"
)
STORED_TRAINING_SET_SQL = _labelled_sql(
    CUSTOMER_FEATURES_SNAPSHOT_SQL, "M - INTERVAL 30 DAY + INTERVAL 0 DAY", "M - INTERVAL 30 DAY + INTERVAL 30 DAY"
)

CLASS_BALANCE_SQL = f"""
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({TRAINING_SET_SQL}) GROUP BY target
"""

FEATURE_PROFILE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
u AS (UNPIVOT (SELECT CAST(total_spent_30 AS DOUBLE) AS total_spent_30, CAST(avg_order_30 AS DOUBLE) AS avg_order_30,
                      CAST(unique_products_30 AS DOUBLE) AS unique_products_30,
                      CAST(days_since_last_order AS DOUBLE) AS days_since_last_order,
                      CAST(customer_lifetime_days AS DOUBLE) AS customer_lifetime_days,
                      CAST(total_orders_count AS DOUBLE) AS total_orders_count FROM t)
      ON COLUMNS(*) INTO NAME feature_name VALUE v)
SELECT feature_name, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.25) AS q25_value, quantile_cont(v, 0.75) AS q75_value
FROM u GROUP BY feature_name
"""


def _staged_hashes(where: str = "TRUE") -> str:
    return f"""SELECT DISTINCT {_hash('invoiceno', 'stockcode', 'description', 'country')} AS row_hash
FROM ({_CLEAN_ROWS}) WHERE {where}"""


WINDOW_DIGEST_BY_DAY_SQL = f"""
WITH d AS (SELECT CAST(invoicedate AS DATE) AS day, {_RAW_DIGEST} AS h FROM retail_lines WHERE invoicedate IS NOT NULL)
SELECT day, count(*) AS rows,
       CAST(sum(CAST(('0x' || substr(h, 1, 15))::UBIGINT AS HUGEINT)) AS DECIMAL(38,0)) AS slice_a,
       CAST(sum(CAST(('0x' || substr(h, 16, 15))::UBIGINT AS HUGEINT)) AS DECIMAL(38,0)) AS slice_b
FROM d GROUP BY day
"""

LOAD_FUNNEL_SQL = f"""
WITH w AS (SELECT max(invoicedate) - INTERVAL 30 DAY AS wm FROM retail_lines),
s AS (SELECT count(*) AS staged FROM ({_staged_hashes("invoicedate >= (SELECT wm FROM w)")}))
SELECT (SELECT wm FROM w) AS watermark, count(*) AS raw_rows,
       count(*) FILTER (WHERE invoicedate >= (SELECT wm FROM w)) AS rows_after_watermark,
       count(*) - count(*) FILTER (WHERE invoicedate >= (SELECT wm FROM w)) AS rows_cut,
       count(*) FILTER (WHERE invoicedate IS NULL) AS null_date_rows,
       (SELECT staged FROM s) AS rows_staged,
       count(*) FILTER (WHERE invoicedate >= (SELECT wm FROM w)) - (SELECT staged FROM s) AS rows_skipped
FROM retail_lines
"""


def _up(col: str) -> str:
    return f"coalesce(upper(replace(trim({col}), 'ß', 'SS')), '')"


RAW_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT extract_id, invoiceno, stockcode, quantity, invoicedate, unitprice, customerid, country,
                  quantity * unitprice AS revenue,
                  {_hash(_up('invoiceno'), _up('stockcode'), _up('description'), _up('country'))} AS row_hash
           FROM retail_lines),
a AS (SELECT extract_id,
  count(*) FILTER (WHERE invoiceno IS NULL) AS null_invoiceno,
  count(*) FILTER (WHERE stockcode IS NULL) AS null_stockcode,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE invoicedate IS NULL) AS null_invoicedate,
  count(*) FILTER (WHERE unitprice IS NULL) AS null_unitprice,
  count(*) FILTER (WHERE customerid IS NULL) AS null_customerid,
  count(*) FILTER (WHERE country IS NULL) AS null_country,
  count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
  count(*) FILTER (WHERE row_hash IS NULL) AS null_row_hash,
  count(*) FILTER (WHERE quantity <= 0) AS quantity_nonpositive,
  count(*) FILTER (WHERE revenue <= 0) AS revenue_nonpositive,
  count(*) FILTER (WHERE unitprice < 0) AS unitprice_negative
  FROM r GROUP BY extract_id),
d AS (SELECT extract_id, count(*) AS duplicate_row_hash FROM
      (SELECT extract_id, row_hash FROM r GROUP BY extract_id, row_hash HAVING count(*) > 1) GROUP BY extract_id),
wide AS (SELECT a.*, coalesce(d.duplicate_row_hash, 0) AS duplicate_row_hash FROM a LEFT JOIN d ON d.extract_id = a.extract_id)
SELECT extract_id, "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM wide UNPIVOT (violations FOR "check" IN (
  null_invoiceno, null_stockcode, null_quantity, null_invoicedate, null_unitprice, null_customerid,
  null_country, null_revenue, null_row_hash, duplicate_row_hash, quantity_nonpositive,
  revenue_nonpositive, unitprice_negative))
"""

EDITED_LINE_VERSIONS_SQL = f"""
WITH k AS (SELECT {_clean('invoiceno')} AS invoiceno, {_clean('stockcode')} AS stockcode, customerid,
                  date_trunc('minute', invoicedate) AS line_minute, quantity, unitprice, extract_id
           FROM retail_lines WHERE {_KEPT})
SELECT invoiceno, stockcode, customerid, line_minute,
       count(DISTINCT CAST(quantity AS VARCHAR) || '|' || CAST(unitprice AS VARCHAR)) AS versions,
       min(extract_id) AS first_extract, max(extract_id) AS last_extract
FROM k GROUP BY invoiceno, stockcode, customerid, line_minute
HAVING count(DISTINCT CAST(quantity AS VARCHAR) || '|' || CAST(unitprice AS VARCHAR)) > 1
"""

HASH_COLLISION_AUDIT_SQL = f"""
WITH s AS ({STAGING_CLEAN_SQL})
SELECT md5(concat_ws('', invoiceno, stockcode, description, CAST(quantity AS VARCHAR),
                     coalesce(strftime(invoicedate, '%Y-%m-%d %H:%M'), ''), {_price('unitprice')},
                     CAST(customerid AS VARCHAR), country)) AS joined_md5, count(*) AS lines
FROM s GROUP BY 1 HAVING count(*) >= 2
"""

_WH_M = f"wh AS ({WAREHOUSE_FULL_LOAD_SQL}), m AS (SELECT max(invoicedate) AS M FROM wh)"

LABEL_VARIANT_DIFF_SQL = f"""
WITH {_WH_M},
spine AS (SELECT DISTINCT customerid FROM wh, m WHERE invoicedate >= M - INTERVAL 120 DAY AND invoicedate < M - INTERVAL 90 DAY),
a AS (SELECT DISTINCT customerid FROM wh, m WHERE invoicedate >= M - INTERVAL 90 DAY AND invoicedate < M - INTERVAL 60 DAY),
b AS (SELECT DISTINCT customerid FROM wh, m WHERE invoicedate >= M - INTERVAL 30 DAY AND invoicedate < M)
SELECT s.customerid, CAST(a.customerid IS NOT NULL AS INTEGER) AS target_from_max,
       CAST(b.customerid IS NOT NULL AS INTEGER) AS target_from_cutoff
FROM spine s LEFT JOIN a ON a.customerid = s.customerid LEFT JOIN b ON b.customerid = s.customerid
WHERE (a.customerid IS NULL) <> (b.customerid IS NULL)
"""

BACKTEST_LABEL_RATES_BY_SHIFT_SQL = f"""
WITH {_WH_M},
s AS (SELECT unnest([0, 30, 60, 90, 120, 150, 180]) AS shift_days),
f AS (SELECT s.shift_days, wh.customerid,
             bool_or(invoicedate >= M - to_days(60 + s.shift_days) AND invoicedate < M - to_days(30 + s.shift_days)) AS in_f,
             bool_or(invoicedate >= M - to_days(30 + s.shift_days) AND invoicedate < M - to_days(s.shift_days)) AS in_t
      FROM wh, m, s GROUP BY s.shift_days, wh.customerid)
SELECT CAST(s.shift_days AS INTEGER) AS shift_days,
       count(f.customerid) FILTER (WHERE in_f) AS customers,
       count(f.customerid) FILTER (WHERE in_f AND in_t) AS positives,
       CASE WHEN count(f.customerid) FILTER (WHERE in_f) > 0
            THEN (count(f.customerid) FILTER (WHERE in_f AND in_t)) / (count(f.customerid) FILTER (WHERE in_f)) END AS positive_rate
FROM s LEFT JOIN f ON f.shift_days = s.shift_days GROUP BY s.shift_days
"""

SEGMENT_REPORT_SQL = f"""
WITH a AS ({SEGMENT_ASSIGNMENT_SQL}),
r AS (SELECT run_id, count(*) AS n FROM a GROUP BY run_id HAVING count(*) FILTER (WHERE prediction IS NULL) = 0)
SELECT a.run_id, segment, count(*) AS customers,
       CAST(round_even(100.0 * count(*) / min(r.n), 0) AS INTEGER) AS share_pct,
       round_even(avg(probability), 2) AS mean_probability,
       CAST(round_even(100.0 * count(*) FILTER (WHERE prediction = 0) / count(*), 0) AS INTEGER) AS pred_0_pct,
       CAST(round_even(100.0 * count(*) FILTER (WHERE prediction = 1) / count(*), 0) AS INTEGER) AS pred_1_pct
FROM a JOIN r ON r.run_id = a.run_id GROUP BY a.run_id, segment
"""

_RUN_TIMES = f"rt AS (SELECT run_id, min(scored_at) AS run_time FROM ({SCORE_HISTORY_DEDUP_SQL}) GROUP BY run_id)"

CURRENT_SCORES_UPSERT_SQL = f"""
WITH a AS ({SEGMENT_ASSIGNMENT_SQL}), {_RUN_TIMES},
j AS (SELECT a.*, rt.run_time, row_number() OVER (PARTITION BY customerid ORDER BY rt.run_time DESC, a.run_id DESC) AS rk
      FROM a JOIN rt ON rt.run_id = a.run_id)
SELECT customerid, run_id, model_id, probability, prediction, segment, run_time FROM j WHERE rk = 1
"""

_FAMILY_RUNS = f"""fr AS (SELECT rt.run_id, mr.model_name,
    lag(rt.run_id) OVER (PARTITION BY mr.model_name ORDER BY rt.run_time, rt.run_id) AS prev_run_id
  FROM (SELECT run_id, min(model_id) AS model_id, min(scored_at) AS run_time FROM ({SCORE_HISTORY_DEDUP_SQL}) GROUP BY run_id) rt
  JOIN model_registry mr ON mr.model_id = rt.model_id)"""

SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({SEGMENT_ASSIGNMENT_SQL}), {_FAMILY_RUNS}
SELECT fr.model_name, fr.run_id, fr.prev_run_id, p.segment AS from_segment, c.segment AS to_segment, count(*) AS customers
FROM fr JOIN a c ON c.run_id = fr.run_id JOIN a p ON p.run_id = fr.prev_run_id AND p.customerid = c.customerid
WHERE fr.prev_run_id IS NOT NULL
GROUP BY fr.model_name, fr.run_id, fr.prev_run_id, p.segment, c.segment
"""

REGISTRY_CONSISTENCY_REPORT_SQL = """
WITH b AS (SELECT model_id, count(*) AS n, count(DISTINCT feature_name) AS d,
                  count(DISTINCT feature_name) FILTER (WHERE feature_name IN ('total_spent_30', 'avg_order_30',
                    'unique_products_30', 'days_since_last_order', 'customer_lifetime_days', 'total_orders_count')) AS six
           FROM feature_baselines GROUP BY model_id),
p AS (SELECT model_path FROM model_registry WHERE model_path IS NOT NULL GROUP BY model_path HAVING count(*) > 1),
f AS (SELECT r.model_id,
        (r.threshold IS NULL OR r.threshold < 0 OR r.threshold > 1) AS threshold_invalid,
        r.roc_auc IS NULL AS auc_missing,
        coalesce(r.roc_auc >= 0.7, false) AND r.model_path IS NULL AS path_missing,
        p.model_path IS NOT NULL AS path_shared,
        b.model_id IS NULL AS baseline_missing,
        b.model_id IS NOT NULL AND b.six < 6 AS baseline_incomplete,
        coalesce(b.n > b.d, false) AS baseline_repeated
      FROM model_registry r LEFT JOIN p ON p.model_path = r.model_path LEFT JOIN b ON b.model_id = r.model_id)
SELECT * FROM f WHERE threshold_invalid OR auc_missing OR path_missing OR path_shared OR baseline_missing
  OR baseline_incomplete OR baseline_repeated
"""

_OUTCOMES = f"""{_WH_M}, d AS ({SCORE_HISTORY_DEDUP_SQL}),
rt AS (SELECT run_id, min(scored_at) AS T FROM d GROUP BY run_id),
o AS (SELECT d.*, rt.T, CAST(EXISTS (SELECT 1 FROM wh WHERE wh.customerid = d.customerid
          AND wh.invoicedate >= rt.T AND wh.invoicedate < rt.T + INTERVAL 30 DAY) AS INTEGER) AS outcome
      FROM d JOIN rt ON rt.run_id = d.run_id, m WHERE rt.T + INTERVAL 30 DAY <= m.M)"""

SCORE_BACKTEST_AUC_SQL = f"""
WITH {_OUTCOMES},
auc AS (SELECT a.run_id, avg(CASE WHEN a.probability > b.probability THEN 1.0
                                  WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
        FROM o a JOIN o b ON a.run_id = b.run_id AND a.outcome = 1 AND b.outcome = 0 GROUP BY a.run_id)
SELECT o.run_id, min(model_id) AS model_id, count(*) AS customers, CAST(sum(outcome) AS BIGINT) AS positives,
       min(auc.auc) AS auc
FROM o LEFT JOIN auc ON auc.run_id = o.run_id GROUP BY o.run_id
"""

_CONFUSION = """count(*) FILTER (WHERE p AND outcome = 1) AS tp, count(*) FILTER (WHERE p AND outcome = 0) AS fp,
       count(*) FILTER (WHERE NOT p AND outcome = 1) AS fn, count(*) FILTER (WHERE NOT p AND outcome = 0) AS tn"""

SCORE_CLASSIFICATION_REPORT_SQL = f"""
WITH {_OUTCOMES},
c AS (SELECT run_id, {_CONFUSION} FROM (SELECT *, probability >= 0.5 AS p FROM o) GROUP BY run_id),
r AS (SELECT run_id, '0' AS label, coalesce(tn / nullif(tn + fn, 0), 0.0) AS precision,
             coalesce(tn / nullif(tn + fp, 0), 0.0) AS recall, tn + fp AS support FROM c
      UNION ALL
      SELECT run_id, '1', coalesce(tp / nullif(tp + fp, 0), 0.0), coalesce(tp / nullif(tp + fn, 0), 0.0), tp + fn FROM c)
SELECT run_id, label, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, CAST(support AS BIGINT) AS support
FROM r
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_OUTCOMES},
t AS (SELECT unnest([0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8,
                     0.85, 0.9, 0.95]::DOUBLE[]) AS threshold),
c AS (SELECT run_id, threshold, {_CONFUSION}
      FROM (SELECT o.*, t.threshold, o.probability >= t.threshold AS p FROM o, t) GROUP BY run_id, threshold)
SELECT run_id, threshold, tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c
"""

SCORE_CALIBRATION_BY_DECILE_SQL = f"""
WITH {_OUTCOMES}
SELECT run_id, CAST(list_sum(list_transform([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[],
                                             lambda e: CAST(probability >= e AS INTEGER))) AS INTEGER) AS bin,
       count(*) AS customers, avg(probability) AS mean_probability, avg(CAST(outcome AS DOUBLE)) AS observed_rate
FROM o GROUP BY 1, 2
"""

SEGMENT_OUTCOME_RATES_SQL = f"""
WITH {_OUTCOMES}
SELECT run_id, CASE WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.4 THEN 'medium' ELSE 'low' END AS segment,
       count(*) AS customers, count(*) FILTER (WHERE outcome = 1) AS buyers,
       avg(CAST(outcome AS DOUBLE)) AS repeat_rate, avg(probability) AS mean_probability
FROM o GROUP BY 1, 2
"""

MODEL_FAMILY_BACKTEST_SQL = f"""
WITH b AS ({SCORE_BACKTEST_AUC_SQL})
SELECT r.model_name, count(*) AS runs, count(b.auc) AS runs_with_auc, avg(b.auc) AS mean_auc, min(b.auc) AS min_auc,
       max(b.auc) AS max_auc, avg(r.roc_auc) AS registered_auc_mean
FROM b JOIN model_registry r ON r.model_id = b.model_id GROUP BY r.model_name
"""


def _pct(cur: str, prev: str) -> str:
    expr = f"(({cur}) - ({prev})) / (({prev}) + 1e-9) * 100"
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def _drift_flag(cols: list[str]) -> str:
    return " OR ".join(f"coalesce(abs({c}) > 20, false)" for c in cols)


_STAT_NAMES = ["mean", "std", "median", "q25", "q75"]

SCORE_DISTRIBUTION_DRIFT_SQL = f"""
WITH d AS ({SCORE_HISTORY_DEDUP_SQL}), {_FAMILY_RUNS},
p AS (SELECT run_id, avg(probability) AS mean, stddev_samp(probability) AS std, quantile_cont(probability, 0.5) AS median,
             quantile_cont(probability, 0.25) AS q25, quantile_cont(probability, 0.75) AS q75 FROM d GROUP BY run_id),
x AS (SELECT fr.model_name, fr.run_id, fr.prev_run_id,
             {", ".join(f"{_pct(f'c.{s}', f'q.{s}')} AS {s}_diff_pct" for s in _STAT_NAMES)}
      FROM fr JOIN p c ON c.run_id = fr.run_id JOIN p q ON q.run_id = fr.prev_run_id)
SELECT *, {_drift_flag([f"{s}_diff_pct" for s in _STAT_NAMES])} AS is_drift FROM x
"""

DRIFT_CHECK_SQL = f"""
WITH s AS ({SCORING_FEATURES_SQL}),
u AS (UNPIVOT (SELECT CAST(total_spent_30 AS DOUBLE) AS total_spent_30, CAST(avg_order_30 AS DOUBLE) AS avg_order_30,
                      CAST(unique_products_30 AS DOUBLE) AS unique_products_30,
                      CAST(days_since_last_order AS DOUBLE) AS days_since_last_order,
                      CAST(customer_lifetime_days AS DOUBLE) AS customer_lifetime_days,
                      CAST(total_orders_count AS DOUBLE) AS total_orders_count FROM s)
      ON COLUMNS(*) INTO NAME feature_name VALUE v),
c AS (SELECT feature_name, avg(v) AS mean, stddev_samp(v) AS std, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75 FROM u GROUP BY feature_name),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, feature_name
                                                 ORDER BY created_at DESC, mean_value DESC) AS rk
                     FROM feature_baselines) WHERE rk = 1),
x AS (SELECT b.model_id, b.feature_name,
             {_pct('c.mean', 'b.mean_value')} AS mean_diff_pct, {_pct('c.std', 'b.std_value')} AS std_diff_pct,
             {_pct('c.median', 'b.median_value')} AS median_diff_pct, {_pct('c.q25', 'b.q25_value')} AS q25_diff_pct,
             {_pct('c.q75', 'b.q75_value')} AS q75_diff_pct
      FROM b JOIN c ON c.feature_name = b.feature_name)
SELECT *, {_drift_flag([f"{s}_diff_pct" for s in _STAT_NAMES])} AS is_drift FROM x
"""

DRIFT_RUN_FLAGS_SQL = f"""
SELECT model_id, count(*) AS features_checked,
       coalesce(bool_or(abs(round_even(mean_diff_pct, 0)) > 20), false) AS drift_detected_mean,
       coalesce(bool_or(abs(round_even(std_diff_pct, 0)) > 20), false) AS drift_detected_std
FROM ({DRIFT_CHECK_SQL}) GROUP BY model_id
"""

"""Independent SQL statements of what selected jobs return, for DuckDB over the input tables.

Each constant is a complete query over views named like the input feeds
(``price_feed``, ``financial_feed``, ...).  They restate the rules set-wise,
without the Spark plans' kernels (as-of steps, version windows), so comparing
a job with its statement checks the kernels too.  Shared pieces are common
table expressions composed below.
"""

from __future__ import annotations

KNOWN_PRICES = """
known AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id, price_date
                                     ORDER BY arrived_at DESC, close DESC, source_file DESC, volume DESC,
                                              open DESC, high DESC, low DESC) AS rn
        FROM price_feed
        WHERE security_id IS NOT NULL AND price_date IS NOT NULL AND close > 0)
    WHERE rn = 1)"""

ACTIONS = """
acts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(trim(action_type)) AS action_type),
               row_number() OVER (PARTITION BY security_id, upper(trim(action_type)), ex_date
                                  ORDER BY arrived_at DESC, details DESC NULLS LAST, source_file DESC) AS rn
        FROM corporate_action_feed WHERE security_id IS NOT NULL AND ex_date IS NOT NULL)
    WHERE rn = 1),
facs AS (
    SELECT a.*, k.close AS prior_close,
           CASE a.action_type
               WHEN 'SPLIT' THEN CAST(a.split_ratio_from AS DOUBLE) / NULLIF(CAST(a.split_ratio_to AS DOUBLE), 0)
               WHEN 'DIVIDEND' THEN (CAST(k.close AS DOUBLE) - CAST(a.dividend_amount AS DOUBLE))
                                    / NULLIF(CAST(k.close AS DOUBLE), 0)
               WHEN 'BONUS' THEN CAST(a.bonus_ratio_from AS DOUBLE)
                                 / NULLIF(CAST(a.bonus_ratio_from AS DOUBLE) + CAST(a.bonus_ratio_to AS DOUBLE), 0)
               ELSE 1.0 END AS factor
    FROM acts a ASOF LEFT JOIN known k ON a.security_id = k.security_id AND a.ex_date > k.price_date)"""

ADJUSTED = """
adj AS (
    SELECT k.*, coalesce((SELECT product(f.factor) FROM facs f
                          WHERE f.security_id = k.security_id AND f.ex_date > k.price_date
                            AND f.factor IS NOT NULL), 1.0) AS cumulative_factor
    FROM known k)"""

CURRENT_SECURITIES = """
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY valid_from DESC, security_key DESC) AS rn
        FROM security_master WHERE is_current)
    WHERE rn = 1)"""

PRICE_FACT = """
fact AS (
    SELECT * FROM (
        SELECT a.price_date, a.security_id, c.security_key,
               CAST(a.open AS DOUBLE) * cumulative_factor AS open_price,
               CAST(a.high AS DOUBLE) * cumulative_factor AS high_price,
               CAST(a.low AS DOUBLE) * cumulative_factor AS low_price,
               CAST(a.close AS DOUBLE) * cumulative_factor AS close_price,
               CAST(round(a.volume / cumulative_factor) AS BIGINT) AS volume,
               a.close AS unadjusted_close
        FROM adj a JOIN cur c ON a.security_id = c.security_id)
    ),
fact_chg AS (
    SELECT *, close_price - lag(close_price) OVER w AS price_change,
           (close_price - lag(close_price) OVER w) / NULLIF(lag(close_price) OVER w, 0) AS price_change_pct,
           volume - lag(volume) OVER w AS volume_change
    FROM fact WINDOW w AS (PARTITION BY security_id ORDER BY price_date)),
pfact AS (SELECT * FROM fact_chg WHERE price_date BETWEEN DATE '2008-01-01' AND DATE '2024-12-31')"""

STATEMENT_VERSIONS = """
stmts AS (
    SELECT *, md5(concat_ws('|', coalesce(CAST(revenue AS VARCHAR), ''), coalesce(CAST(ebitda AS VARCHAR), ''),
                  coalesce(CAST(net_income AS VARCHAR), ''), coalesce(CAST(total_assets AS VARCHAR), ''),
                  coalesce(CAST(total_liabilities AS VARCHAR), ''), coalesce(CAST(total_equity AS VARCHAR), '')))
               AS hash_diff
    FROM financial_feed
    WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL AND publication_date IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER k AS seq,
           lag(revenue) OVER k AS p_rev, lag(ebitda) OVER k AS p_ebitda, lag(net_income) OVER k AS p_ni,
           lag(total_assets) OVER k AS p_ta, lag(total_liabilities) OVER k AS p_tl, lag(total_equity) OVER k AS p_te
    FROM stmts
    WINDOW k AS (PARTITION BY security_id, reporting_period_end, publication_date
                 ORDER BY arrived_at, source_file, hash_diff)),
opened AS (
    SELECT * FROM ordered
    WHERE seq = 1 OR revenue IS DISTINCT FROM p_rev OR ebitda IS DISTINCT FROM p_ebitda
       OR net_income IS DISTINCT FROM p_ni OR total_assets IS DISTINCT FROM p_ta
       OR total_liabilities IS DISTINCT FROM p_tl OR total_equity IS DISTINCT FROM p_te),
vault AS (
    SELECT *, arrived_at AS valid_from,
           lead(arrived_at) OVER (PARTITION BY security_id, reporting_period_end, publication_date
                                  ORDER BY arrived_at, source_file, hash_diff) AS valid_to
    FROM opened)"""

ADJUSTMENT_FACTORS_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}
SELECT security_id, action_type, ex_date, prior_close, factor, adjustment_factor AS vendor_factor FROM facs"""

ADJUSTED_PRICES_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}
SELECT security_id, price_date, close AS unadjusted_close, cumulative_factor,
       CAST(open AS DOUBLE) * cumulative_factor AS adj_open, CAST(high AS DOUBLE) * cumulative_factor AS adj_high,
       CAST(low AS DOUBLE) * cumulative_factor AS adj_low, CAST(close AS DOUBLE) * cumulative_factor AS adj_close,
       CAST(round(volume / cumulative_factor) AS BIGINT) AS adj_volume
FROM adj"""

LOAD_FACT_DAILY_PRICES_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}
SELECT price_date, security_id, security_key, open_price, high_price, low_price, close_price, volume,
       unadjusted_close, price_change, price_change_pct, volume_change
FROM pfact"""

ROLLING_RETURNS_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}
SELECT security_id, price_date, close_price,
       CASE WHEN lag(close_price, 1) OVER w > 0 THEN (close_price - lag(close_price, 1) OVER w) / lag(close_price, 1) OVER w * 100 END AS return_1d,
       CASE WHEN lag(close_price, 5) OVER w > 0 THEN (close_price - lag(close_price, 5) OVER w) / lag(close_price, 5) OVER w * 100 END AS return_1w,
       CASE WHEN lag(close_price, 21) OVER w > 0 THEN (close_price - lag(close_price, 21) OVER w) / lag(close_price, 21) OVER w * 100 END AS return_1m,
       CASE WHEN lag(close_price, 63) OVER w > 0 THEN (close_price - lag(close_price, 63) OVER w) / lag(close_price, 63) OVER w * 100 END AS return_3m,
       CASE WHEN lag(close_price, 126) OVER w > 0 THEN (close_price - lag(close_price, 126) OVER w) / lag(close_price, 126) OVER w * 100 END AS return_6m,
       CASE WHEN lag(close_price, 252) OVER w > 0 THEN (close_price - lag(close_price, 252) OVER w) / lag(close_price, 252) OVER w * 100 END AS return_1y,
       CASE WHEN lag(close_price, 756) OVER w > 0 THEN (close_price - lag(close_price, 756) OVER w) / lag(close_price, 756) OVER w * 100 END AS return_3y
FROM pfact WINDOW w AS (PARTITION BY security_id ORDER BY price_date)"""

ASOF_PRICES_WITH_FINANCIALS_SQL = f"""
WITH {KNOWN_PRICES},
stmts AS (SELECT * FROM financial_feed
          WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL AND publication_date IS NOT NULL),
matched AS (
    SELECT k.security_id, k.price_date, k.close,
           (SELECT struct_pack(p := s.reporting_period_end, d := s.publication_date, r := s.revenue, n := s.net_income)
            FROM stmts s WHERE s.security_id = k.security_id AND s.publication_date <= k.price_date
            ORDER BY s.reporting_period_end DESC, s.publication_date DESC, s.arrived_at DESC, s.source_file DESC
            LIMIT 1) AS m
    FROM known k)
SELECT security_id, price_date, close, m.p AS reporting_period_end, m.d AS publication_date,
       m.r AS revenue, m.n AS net_income
FROM matched"""

FINANCIAL_CHANGE_HASHES_SQL = f"""
WITH {STATEMENT_VERSIONS}
SELECT security_id, reporting_period_end, publication_date, hash_diff, min(arrived_at) AS first_arrived_at,
       count(*) AS row_count
FROM stmts GROUP BY ALL"""

CURRENT_FINANCIALS_SQL = f"""
WITH {STATEMENT_VERSIONS}
SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
       total_liabilities, total_equity, valid_from
FROM vault WHERE valid_to IS NULL"""

UPSERT_VAULT_FINANCIALS_SQL = f"""
WITH {STATEMENT_VERSIONS}
SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
       total_liabilities, total_equity, valid_from, valid_to, valid_to IS NULL AS is_current
FROM vault"""

LATEST_KNOWN_FINANCIALS_SQL = f"""
WITH {STATEMENT_VERSIONS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                                 ORDER BY publication_date DESC, arrived_at DESC, source_file DESC,
                                          hash_diff DESC) AS rn
    FROM stmts WHERE publication_date <= DATE '2020-06-30')
SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
       total_liabilities, total_equity
FROM ranked WHERE rn = 1"""

FINANCIAL_RATIOS_SQL = f"""
WITH {STATEMENT_VERSIONS}, {CURRENT_SECURITIES},
f AS (SELECT v.* FROM vault v JOIN cur c ON v.security_id = c.security_id
      WHERE v.valid_to IS NULL AND v.reporting_period_end BETWEEN DATE '2007-01-01' AND DATE '2024-12-31')
SELECT security_id, reporting_period_end, publication_date,
       CASE WHEN revenue > 0 AND gross_profit IS NOT NULL THEN CAST(gross_profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS gross_margin,
       CASE WHEN revenue > 0 AND ebitda IS NOT NULL THEN CAST(ebitda AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS ebitda_margin,
       CASE WHEN revenue > 0 AND ebit IS NOT NULL THEN CAST(ebit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS ebit_margin,
       CASE WHEN revenue > 0 AND net_income IS NOT NULL THEN CAST(net_income AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS net_margin,
       CASE WHEN total_assets > 0 AND net_income IS NOT NULL THEN CAST(net_income AS DOUBLE) / CAST(total_assets AS DOUBLE) * 100 END AS roa,
       CASE WHEN total_equity > 0 AND net_income IS NOT NULL THEN CAST(net_income AS DOUBLE) / CAST(total_equity AS DOUBLE) * 100 END AS roe,
       CASE WHEN total_assets > 0 AND total_equity IS NOT NULL THEN CAST(total_equity AS DOUBLE) / CAST(total_assets AS DOUBLE) * 100 END AS equity_ratio,
       CASE WHEN total_assets > 0 AND total_liabilities IS NOT NULL THEN CAST(total_liabilities AS DOUBLE) / CAST(total_assets AS DOUBLE) * 100 END AS debt_ratio,
       CASE WHEN total_equity > 0 AND total_liabilities IS NOT NULL THEN CAST(total_liabilities AS DOUBLE) / CAST(total_equity AS DOUBLE) END AS debt_to_equity
FROM f"""

USAGE_COST_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT CAST(query_timestamp AS DATE) AS day, count(*) AS queries,
       CAST(sum(execution_time_ms) AS DOUBLE) / 3600000 AS charged_hours,
       CAST(sum(execution_time_ms) AS DOUBLE) / 3600000 * 5.0 AS estimated_cost
FROM q GROUP BY 1"""

HOURLY_LOAD_SCORE_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT date_trunc('hour', query_timestamp) AS hour,
       avg(CASE WHEN execution_time_ms > 60000 THEN 80 WHEN execution_time_ms > 30000 THEN 50 ELSE 20 END)
           AS avg_load_score,
       count(*) AS query_count
FROM q GROUP BY 1"""

QUERY_PERFORMANCE_METRICS_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT date_trunc('hour', query_timestamp) AS hour, count(*) AS query_count,
       count(*) FILTER (WHERE query_status IS DISTINCT FROM 'SUCCESS') AS aborted,
       avg(execution_time_ms) AS avg_ms, max(execution_time_ms) AS max_ms,
       quantile_cont(execution_time_ms, 0.5) AS p50_ms, quantile_cont(execution_time_ms, 0.95) AS p95_ms,
       sum(rows_returned) AS total_rows
FROM q GROUP BY 1"""

QUEUE_WAITS_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT queue_name, count(*) AS query_count, avg(queue_wait_ms) AS avg_wait_ms, max(queue_wait_ms) AS max_wait_ms,
       count(*) FILTER (WHERE queue_wait_ms > 0) AS waited_queries, avg(execution_time_ms) AS avg_exec_ms
FROM q GROUP BY queue_name"""

EXPENSIVE_QUERIES_SQL = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log)
SELECT query_id, user_name, query_timestamp, execution_time_ms, query_status,
       CAST(execution_time_ms AS DOUBLE) / 3600000 * 1.086 AS est_cost, trim(query_text) AS query_text
FROM q WHERE execution_time_ms >= 60000 ORDER BY execution_time_ms DESC, query_id LIMIT 20"""

ETL_DASHBOARD_SQL = """
WITH r AS (SELECT DISTINCT ON (job_log_id) * FROM etl_runs)
SELECT date_trunc('hour', start_time) AS hour, job_name, data_source, count(*) AS runs,
       avg(execution_time_seconds) AS avg_seconds, max(execution_time_seconds) AS max_seconds,
       sum(records_processed) AS records_processed, sum(records_failed) AS records_failed,
       round(count(*) FILTER (WHERE status = 'SUCCESS') * 100.0 / count(*), 2) AS success_rate
FROM r GROUP BY 1, 2, 3"""

KEY_SKEW_SQL = """
WITH counted AS (
    SELECT 'query_id_mod_16' AS analysis, CAST(((query_id % 16) + 16) % 16 AS VARCHAR) AS bucket, count(*) AS n
    FROM query_log GROUP BY 2
    UNION ALL
    SELECT 'user_name', user_name, count(*) FROM query_log GROUP BY 2),
agg AS (SELECT analysis, count(*) AS buckets, max(n) AS max_rows, min(n) AS min_rows FROM counted GROUP BY 1)
SELECT a.analysis, buckets, max_rows, min_rows, CAST(max_rows AS DOUBLE) / min_rows AS skew_ratio,
       CASE WHEN CAST(max_rows AS DOUBLE) / min_rows > 2.0 THEN 'HIGH'
            WHEN CAST(max_rows AS DOUBLE) / min_rows > 1.5 THEN 'MEDIUM' END AS level,
       (SELECT bucket FROM counted c WHERE c.analysis = a.analysis AND c.n = a.max_rows
        ORDER BY bucket NULLS LAST LIMIT 1) AS top_bucket
FROM agg a"""

COMPLETENESS_PROFILE_SQL = """
SELECT source, count(*) AS row_count, count(DISTINCT security_id) AS distinct_securities,
       count(DISTINCT price_date) AS distinct_days, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) FILTER (WHERE close IS NULL) AS null_close_rows,
       count(*) FILTER (WHERE close <= 0) AS non_positive_close_rows,
       count(*) FILTER (WHERE volume <= 0) AS non_positive_volume_rows,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume_rows
FROM price_feed GROUP BY GROUPING SETS ((source), ())"""

DUPLICATE_PRICE_KEYS_SQL = """
SELECT security_id, price_date, count(*) AS row_count, count(*) - 1 AS surplus_rows,
       count(DISTINCT close) AS distinct_closes
FROM price_feed GROUP BY ALL HAVING count(*) > 1"""

UNKNOWN_SECURITY_ROWS_SQL = """
SELECT security_id, count(*) AS row_count, min(price_date) AS first_date, max(price_date) AS last_date
FROM price_feed p
WHERE security_id IS NULL OR NOT EXISTS (SELECT 1 FROM security_master m WHERE m.security_id = p.security_id)
GROUP BY security_id"""

BALANCE_SHEET_BREACHES_SQL = """
SELECT security_id, reporting_period_end, publication_date, total_assets, total_liabilities, total_equity,
       total_assets - total_liabilities - total_equity AS imbalance, source_file, arrived_at
FROM financial_feed
WHERE abs(total_assets - total_liabilities - total_equity) * 100 > abs(total_assets)"""

TRADING_DATE_GAPS_SQL = """
WITH g AS (
    SELECT security_id, price_date, lag(price_date) OVER w AS previous_date,
           CAST(price_date - lag(price_date) OVER w AS INTEGER) AS gap_days
    FROM price_feed WHERE security_id IS NOT NULL AND price_date IS NOT NULL
    WINDOW w AS (PARTITION BY security_id ORDER BY price_date))
SELECT * FROM g WHERE gap_days > 5"""

LOAD_GATE_CHECK_SQL = """
SELECT *, null_key_rows = 0 AND bad_value_rows = 0 AS passes FROM (
SELECT 'prices' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE security_id IS NULL OR price_date IS NULL OR close IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS bad_value_rows,
       0 AS warning_rows
FROM price_feed
UNION ALL
SELECT 'financials', count(*),
       count(*) FILTER (WHERE security_id IS NULL OR reporting_period_end IS NULL OR publication_date IS NULL),
       count(*) FILTER (WHERE publication_date < reporting_period_end),
       count(*) FILTER (WHERE abs(total_assets - total_liabilities - total_equity) * 100 > abs(total_assets))
FROM financial_feed)"""

CALENDAR_SUMMARY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
usable AS (SELECT DISTINCT price_date FROM price_feed
           WHERE price_date >= DATE '2000-01-01' AND price_date <= CAST(arrived_at AS DATE)),
marked AS (
    SELECT d, dayofweek(d) IN (0, 6) AS is_weekend,
           (month(d) = 1 AND day(d) = 26) OR (month(d) = 8 AND day(d) = 15) OR (month(d) = 10 AND day(d) = 2)
           OR (dayofweek(d) NOT IN (0, 6) AND d BETWEEN (SELECT min(price_date) FROM usable)
                                               AND (SELECT max(price_date) FROM usable)
               AND d NOT IN (SELECT price_date FROM usable)) AS is_holiday,
           CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS fiscal_year
    FROM days)
SELECT fiscal_year, count(*) AS total_days, count(*) FILTER (WHERE NOT is_weekend AND NOT is_holiday) AS trading_days,
       count(*) FILTER (WHERE is_weekend) AS weekend_days
FROM marked GROUP BY GROUPING SETS ((fiscal_year), ())"""

WIDEN_FINANCIAL_METRICS_SQL = """
WITH m AS (SELECT *, regexp_replace(lower(trim(metric_name)), ' +', '_', 'g') AS metric FROM financial_metrics_long)
SELECT security_id, reporting_period_end, publication_date,
       max(metric_value) FILTER (WHERE metric = 'revenue') AS revenue,
       max(metric_value) FILTER (WHERE metric = 'ebitda') AS ebitda,
       max(metric_value) FILTER (WHERE metric = 'net_income') AS net_income,
       max(metric_value) FILTER (WHERE metric = 'total_assets') AS total_assets,
       max(metric_value) FILTER (WHERE metric = 'total_liabilities') AS total_liabilities,
       max(metric_value) FILTER (WHERE metric = 'total_equity') AS total_equity
FROM m WHERE metric IN ('revenue', 'ebitda', 'net_income', 'total_assets', 'total_liabilities', 'total_equity')
GROUP BY ALL"""

CURRENT_INDEX_CONSTITUENTS_SQL = f"""
WITH {CURRENT_SECURITIES}
SELECT m.index_name, m.security_id, m.effective_date, c.security_name, c.sector, c.market_cap_category,
       max(m.weight) AS weight
FROM index_membership m JOIN cur c ON c.security_id = m.security_id
WHERE m.is_current GROUP BY ALL"""

INDEX_CONSTITUENTS_AS_OF_SQL = """
WITH v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY valid_from DESC, security_key DESC) AS rn
        FROM security_master
        WHERE valid_from <= DATE '2020-06-30' AND (valid_to IS NULL OR DATE '2020-06-30' < valid_to))
    WHERE rn = 1)
SELECT DISTINCT m.index_name, m.security_id, m.effective_date, v.security_key, v.security_name, v.sector
FROM index_membership m JOIN v ON v.security_id = m.security_id
WHERE m.effective_date <= DATE '2020-06-30' AND (m.exit_date IS NULL OR DATE '2020-06-30' < m.exit_date)"""

REVENUE_CAGR_SQL = f"""
WITH {STATEMENT_VERSIONS},
s AS (SELECT * FROM vault WHERE valid_to IS NULL AND publication_date <= DATE '2022-06-30'
      AND reporting_period_end >= DATE '2022-06-30' - INTERVAL 1825 DAY),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id
                          ORDER BY reporting_period_end, publication_date DESC) AS rn FROM s) WHERE rn = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id
                         ORDER BY reporting_period_end DESC, publication_date DESC) AS rn FROM s) WHERE rn = 1)
SELECT f.security_id, f.reporting_period_end AS first_period_end, l.reporting_period_end AS last_period_end,
       f.revenue AS first_revenue, l.revenue AS last_revenue,
       CASE WHEN f.revenue > 0 AND l.revenue > 0
            THEN (power(CAST(l.revenue AS DOUBLE) / CAST(f.revenue AS DOUBLE), 1.0 / 5) - 1) * 100 END AS cagr_pct
FROM firsts f JOIN lasts l ON f.security_id = l.security_id"""

VALIDATE_PRICE_FILES_SQL = """
WITH p AS (SELECT *, CASE WHEN security_id = '' THEN NULL ELSE security_id END AS sid FROM price_feed),
moves AS (
    SELECT source_file, bool_or(abs(close - prev) > 0.5 * prev) AS big_move FROM (
        SELECT source_file, close,
               CASE WHEN security_id <> '' THEN
                   lag(close) OVER (PARTITION BY source_file, security_id ORDER BY price_date, arrived_at, close) END AS prev
        FROM p)
    GROUP BY source_file),
dups AS (
    SELECT DISTINCT source_file FROM p GROUP BY source_file, security_id, price_date HAVING count(*) > 1),
checks AS (
    SELECT source_file, count(*) AS row_count,
           (bool_or(sid IS NULL))::INT + (bool_or(price_date IS NULL))::INT + (bool_or(open IS NULL))::INT
         + (bool_or(high IS NULL))::INT + (bool_or(low IS NULL))::INT + (bool_or(close IS NULL))::INT
         + (bool_or(volume IS NULL))::INT
         + coalesce(bool_or(price_date > DATE '2024-12-31'), false)::INT
         + coalesce(bool_or(price_date < DATE '2000-01-01'), false)::INT
         + coalesce(bool_or(open <= 0), false)::INT + coalesce(bool_or(open > 1000000), false)::INT
         + coalesce(bool_or(high <= 0), false)::INT + coalesce(bool_or(high > 1000000), false)::INT
         + coalesce(bool_or(low <= 0), false)::INT + coalesce(bool_or(low > 1000000), false)::INT
         + coalesce(bool_or(close <= 0), false)::INT + coalesce(bool_or(close > 1000000), false)::INT
         + coalesce(bool_or(high < low), false)::INT
         + coalesce(bool_or(close < low OR close > high), false)::INT AS error_count,
           (bool_or(sid IS NULL))::INT AS null_id_warning
    FROM p GROUP BY source_file)
SELECT c.source_file, c.row_count, CAST(c.error_count AS BIGINT) AS error_count,
       CAST(coalesce(m.big_move, false)::INT + c.null_id_warning + (d.source_file IS NOT NULL)::INT AS BIGINT)
           AS warning_count,
       c.error_count = 0 AS is_valid
FROM checks c LEFT JOIN moves m ON m.source_file = c.source_file LEFT JOIN dups d ON d.source_file = c.source_file"""

FLOW_VERSIONS = """
fl AS (SELECT * FROM flow_feed WHERE security_id IS NOT NULL AND flow_date IS NOT NULL),
flo AS (
    SELECT *, row_number() OVER k AS seq, lag(fii_buy_value) OVER k AS p1, lag(fii_sell_value) OVER k AS p2,
           lag(dii_buy_value) OVER k AS p3, lag(dii_sell_value) OVER k AS p4
    FROM fl WINDOW k AS (PARTITION BY security_id, flow_date
                         ORDER BY arrived_at, source_file, fii_buy_value, fii_sell_value, dii_buy_value,
                                  dii_sell_value)),
flv AS (
    SELECT *, arrived_at AS valid_from,
           lead(arrived_at) OVER (PARTITION BY security_id, flow_date ORDER BY arrived_at, source_file, fii_buy_value,
                                  fii_sell_value, dii_buy_value, dii_sell_value)
               AS valid_to
    FROM flo
    WHERE seq = 1 OR fii_buy_value IS DISTINCT FROM p1 OR fii_sell_value IS DISTINCT FROM p2
       OR dii_buy_value IS DISTINCT FROM p3 OR dii_sell_value IS DISTINCT FROM p4)"""

PRICE_CHANGE_BREACHES_SQL = """
WITH p AS (
    SELECT security_id, price_date, close,
           last_value(close IGNORE NULLS) OVER (PARTITION BY security_id ORDER BY price_date, arrived_at, close
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_close
    FROM price_feed
    WHERE security_id IS NOT NULL
      AND security_id NOT IN (SELECT security_id FROM corporate_action_feed WHERE security_id IS NOT NULL))
SELECT security_id, price_date, close, prior_close,
       CASE WHEN prior_close <> 0 THEN (CAST(close AS DOUBLE) / CAST(prior_close AS DOUBLE) - 1) * 100 END
           AS pct_change
FROM p
WHERE close IS NOT NULL AND prior_close IS NOT NULL AND abs(close - prior_close) * 100 > 50 * abs(prior_close)"""

FINANCIALS_AS_OF_SQL = f"""
WITH {STATEMENT_VERSIONS}
SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
       total_liabilities, total_equity, valid_from
FROM vault
WHERE publication_date <= DATE '2020-06-30' AND valid_from <= TIMESTAMP '2020-06-30 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2020-06-30 00:00:00' < valid_to)"""

RESTATEMENT_HISTORY_SQL = f"""
WITH {STATEMENT_VERSIONS},
counted AS (SELECT *, count(*) OVER (PARTITION BY security_id, reporting_period_end) AS n FROM vault)
SELECT security_id, reporting_period_end,
       CAST(row_number() OVER (PARTITION BY security_id, reporting_period_end
                               ORDER BY publication_date, valid_from) AS INTEGER) AS version_seq,
       publication_date, valid_from, valid_to, revenue, net_income
FROM counted WHERE n > 1"""

FIN_FACT = """
ffact AS (
    SELECT v.*, c.security_key, count(*) OVER (PARTITION BY v.security_id, v.reporting_period_end) > 1 AS is_restated
    FROM vault v JOIN cur c ON v.security_id = c.security_id
    WHERE v.valid_to IS NULL AND v.reporting_period_end BETWEEN DATE '2007-01-01' AND DATE '2024-12-31')"""

REVENUE_GROWTH_SQL = f"""
WITH {STATEMENT_VERSIONS}, {CURRENT_SECURITIES}, {FIN_FACT},
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                                                  ORDER BY publication_date DESC) AS rq FROM ffact) WHERE rq = 1),
g AS (SELECT *, lag(revenue, 4) OVER w AS revenue_4q_ago, lag(net_income, 4) OVER w AS ni_4q
      FROM q WINDOW w AS (PARTITION BY security_id ORDER BY reporting_period_end))
SELECT security_id, reporting_period_end, publication_date, revenue, revenue_4q_ago,
       CASE WHEN revenue_4q_ago > 0 AND revenue IS NOT NULL
            THEN (CAST(revenue AS DOUBLE) - CAST(revenue_4q_ago AS DOUBLE)) / CAST(revenue_4q_ago AS DOUBLE) * 100 END
           AS revenue_growth_pct,
       CASE WHEN ni_4q > 0 AND net_income IS NOT NULL
            THEN (CAST(net_income AS DOUBLE) - CAST(ni_4q AS DOUBLE)) / CAST(ni_4q AS DOUBLE) * 100 END
           AS net_income_growth_pct
FROM g"""

LOAD_FACT_QUARTERLY_FINANCIALS_SQL = f"""
WITH {STATEMENT_VERSIONS}, {CURRENT_SECURITIES}, {FIN_FACT}
SELECT security_id, reporting_period_end, publication_date, security_key, publication_date AS as_of_date,
       is_restated, revenue, gross_profit, ebitda, ebit, net_income, total_assets, total_liabilities, total_equity
FROM ffact"""

SECTOR_DAILY_AGGREGATES_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}
SELECT p.price_date, c.sector, count(DISTINCT p.security_id) AS num_securities, avg(p.close_price) AS avg_close,
       sum(p.volume) AS total_volume, avg(p.price_change_pct) AS avg_change_pct,
       stddev_samp(p.price_change_pct) AS stddev_change_pct
FROM pfact p JOIN cur c ON p.security_id = c.security_id GROUP BY ALL"""

MONTHLY_PRICE_REPORT_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}
SELECT p.security_id, CAST(date_trunc('month', p.price_date) AS DATE) AS month_start, c.sector,
       count(*) AS trading_days, avg(p.close_price) AS avg_close, max(p.high_price) AS max_high,
       min(p.low_price) AS min_low, sum(p.volume) AS total_volume
FROM pfact p JOIN cur c ON p.security_id = c.security_id GROUP BY ALL"""

ROLLING_RISK_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}
SELECT security_id, price_date, stddev_samp(price_change_pct) OVER w AS volatility_20d,
       avg(volume) OVER w AS avg_volume_20d
FROM pfact WINDOW w AS (PARTITION BY security_id ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

MARKET_CAP_RANKINGS_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}, {STATEMENT_VERSIONS}, {FIN_FACT},
lc AS (SELECT security_id, arg_max(close_price, price_date) AS latest_close FROM pfact GROUP BY 1),
le AS (SELECT security_id, arg_max(total_equity, (reporting_period_end, publication_date)) AS eq FROM ffact GROUP BY 1),
u AS (SELECT c.security_id, c.sector, c.market_cap_category, lc.latest_close,
             coalesce(le.eq, CAST(0 AS DECIMAL(18,2))) AS latest_equity,
             lc.latest_close * CAST(coalesce(le.eq, 0) AS DOUBLE) AS market_cap
      FROM cur c JOIN lc ON lc.security_id = c.security_id LEFT JOIN le ON le.security_id = c.security_id
      WHERE c.delisting_date IS NULL)
SELECT *, CAST(ntile(100) OVER (ORDER BY market_cap, security_id) AS INTEGER) AS percentile_rank FROM u"""

LOAD_FACT_INSTITUTIONAL_FLOWS_SQL = f"""
WITH {CURRENT_SECURITIES}, {FLOW_VERSIONS}
SELECT f.security_id, f.flow_date, c.security_key, f.fii_buy_value - f.fii_sell_value AS net_fii_flow,
       f.dii_buy_value - f.dii_sell_value AS net_dii_flow,
       (f.fii_buy_value - f.fii_sell_value) + (f.dii_buy_value - f.dii_sell_value) AS total_institutional_flow
FROM flv f JOIN cur c ON f.security_id = c.security_id
WHERE f.valid_to IS NULL AND f.flow_date BETWEEN DATE '2012-01-01' AND DATE '2024-12-31'"""

UPSERT_VAULT_FLOWS_SQL = f"""
WITH {FLOW_VERSIONS}
SELECT security_id, flow_date, fii_buy_value, fii_sell_value, dii_buy_value, dii_sell_value,
       fii_buy_value - fii_sell_value AS net_fii_flow, dii_buy_value - dii_sell_value AS net_dii_flow,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM flv"""

DESCRIBE_ACTIONS_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}
SELECT security_id,
       CAST(row_number() OVER (PARTITION BY security_id ORDER BY ex_date DESC, action_type) AS INTEGER)
           AS rank_in_security,
       action_type, ex_date, adjustment_factor,
       CASE action_type
           WHEN 'SPLIT' THEN CAST(split_ratio_from AS VARCHAR) || ':' || CAST(split_ratio_to AS VARCHAR)
           WHEN 'BONUS' THEN CAST(bonus_ratio_from AS VARCHAR) || ':' || CAST(bonus_ratio_to AS VARCHAR)
           WHEN 'DIVIDEND' THEN 'Rs ' || CAST(dividend_amount AS VARCHAR)
           ELSE details END AS action_details
FROM acts"""

LOOKAHEAD_AUDIT_SQL = f"""
WITH {KNOWN_PRICES},
periods AS (SELECT security_id, reporting_period_end, max(publication_date) AS publication_date FROM financial_feed
            WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL AND publication_date IS NOT NULL
            GROUP BY ALL),
paired AS (SELECT k.security_id, k.price_date, s.publication_date
           FROM known k ASOF LEFT JOIN periods s
                ON k.security_id = s.security_id AND k.price_date >= s.reporting_period_end)
SELECT security_id, count(*) AS rows_checked, count(*) FILTER (WHERE publication_date > price_date) AS lookahead_rows,
       min(price_date) FILTER (WHERE publication_date > price_date) AS first_lookahead_date
FROM paired GROUP BY security_id"""

LISTED_UNIVERSE_AS_OF_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY
              CASE WHEN valid_from <= DATE '2020-06-30' AND (valid_to IS NULL OR DATE '2020-06-30' < valid_to)
                   THEN 0 ELSE 1 END,
              CASE WHEN valid_from <= DATE '2020-06-30' AND (valid_to IS NULL OR DATE '2020-06-30' < valid_to)
                   THEN valid_from END DESC NULLS LAST,
              valid_from, security_key) AS rn
    FROM security_master)
SELECT security_id, security_name, sector, market_cap_category, listing_date, delisting_date
FROM ranked WHERE rn = 1 AND listing_date <= DATE '2020-06-30'
  AND (delisting_date IS NULL OR delisting_date > DATE '2020-06-30')"""

MONTH_END_TRADING_DAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
usable AS (SELECT DISTINCT price_date FROM price_feed
           WHERE price_date >= DATE '2000-01-01' AND price_date <= CAST(arrived_at AS DATE)),
marked AS (
    SELECT d, NOT (dayofweek(d) IN (0, 6)
           OR (month(d) = 1 AND day(d) = 26) OR (month(d) = 8 AND day(d) = 15) OR (month(d) = 10 AND day(d) = 2)
           OR (dayofweek(d) NOT IN (0, 6) AND d BETWEEN (SELECT min(price_date) FROM usable)
                                                 AND (SELECT max(price_date) FROM usable)
               AND d NOT IN (SELECT price_date FROM usable))) AS trading
    FROM days)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, max(d) FILTER (WHERE trading) AS last_trading_day,
       count(*) FILTER (WHERE trading) AS trading_days, month(min(d)) IN (3, 6, 9, 12) AS is_quarter_end_month,
       CASE WHEN month(min(d)) >= 4 THEN year(min(d)) ELSE year(min(d)) - 1 END AS fiscal_year
FROM marked GROUP BY 1"""

ORPHAN_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT security_id FROM security_master),
c AS (
    SELECT 'security_changes' AS t, security_id FROM security_changes UNION ALL
    SELECT 'price_feed', security_id FROM price_feed UNION ALL
    SELECT 'corporate_action_feed', security_id FROM corporate_action_feed UNION ALL
    SELECT 'financial_feed', security_id FROM financial_feed UNION ALL
    SELECT 'financial_metrics_long', security_id FROM financial_metrics_long UNION ALL
    SELECT 'flow_feed', security_id FROM flow_feed UNION ALL
    SELECT 'index_membership', security_id FROM index_membership)
SELECT t AS child_table, 'security_id' AS child_column, 'security_master' AS parent_table,
       'security_id' AS parent_column, count(*) AS child_rows, count(*) FILTER (WHERE c.security_id IS NULL)
           AS null_key_rows,
       count(*) FILTER (WHERE c.security_id IS NOT NULL AND m.security_id IS NULL) AS orphan_rows,
       count(DISTINCT c.security_id) FILTER (WHERE m.security_id IS NULL) AS distinct_orphan_ids
FROM c LEFT JOIN m ON c.security_id = m.security_id GROUP BY t"""

# Query name -> statement.
STATEMENTS = {
    "adjustment_factors": ADJUSTMENT_FACTORS_SQL,
    "adjusted_prices": ADJUSTED_PRICES_SQL,
    "load_fact_daily_prices": LOAD_FACT_DAILY_PRICES_SQL,
    "rolling_returns": ROLLING_RETURNS_SQL,
    "asof_prices_with_financials": ASOF_PRICES_WITH_FINANCIALS_SQL,
    "financial_change_hashes": FINANCIAL_CHANGE_HASHES_SQL,
    "current_financials": CURRENT_FINANCIALS_SQL,
    "upsert_vault_financials": UPSERT_VAULT_FINANCIALS_SQL,
    "latest_known_financials": LATEST_KNOWN_FINANCIALS_SQL,
    "financial_ratios": FINANCIAL_RATIOS_SQL,
    "usage_cost": USAGE_COST_SQL,
    "hourly_load_score": HOURLY_LOAD_SCORE_SQL,
    "query_performance_metrics": QUERY_PERFORMANCE_METRICS_SQL,
    "queue_waits": QUEUE_WAITS_SQL,
    "expensive_queries": EXPENSIVE_QUERIES_SQL,
    "etl_dashboard": ETL_DASHBOARD_SQL,
    "key_skew": KEY_SKEW_SQL,
    "calendar_summary": CALENDAR_SUMMARY_SQL,
    "widen_financial_metrics": WIDEN_FINANCIAL_METRICS_SQL,
    "current_index_constituents": CURRENT_INDEX_CONSTITUENTS_SQL,
    "index_constituents_as_of": INDEX_CONSTITUENTS_AS_OF_SQL,
    "revenue_cagr": REVENUE_CAGR_SQL,
    "financials_as_of": FINANCIALS_AS_OF_SQL,
    "restatement_history": RESTATEMENT_HISTORY_SQL,
    "revenue_growth": REVENUE_GROWTH_SQL,
    "load_fact_quarterly_financials": LOAD_FACT_QUARTERLY_FINANCIALS_SQL,
    "sector_daily_aggregates": SECTOR_DAILY_AGGREGATES_SQL,
    "monthly_price_report": MONTHLY_PRICE_REPORT_SQL,
    "rolling_risk": ROLLING_RISK_SQL,
    "market_cap_rankings": MARKET_CAP_RANKINGS_SQL,
    "load_fact_institutional_flows": LOAD_FACT_INSTITUTIONAL_FLOWS_SQL,
    "upsert_vault_flows": UPSERT_VAULT_FLOWS_SQL,
    "describe_actions": DESCRIBE_ACTIONS_SQL,
    "lookahead_audit": LOOKAHEAD_AUDIT_SQL,
    "listed_universe_as_of": LISTED_UNIVERSE_AS_OF_SQL,
    "month_end_trading_days": MONTH_END_TRADING_DAYS_SQL,
    "orphan_audit": ORPHAN_AUDIT_SQL,
}

RECONCILE_ADJUSTMENTS_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}
SELECT security_id, action_type, ex_date, factor, adjustment_factor AS vendor_factor,
       abs(factor - CAST(adjustment_factor AS DOUBLE)) AS abs_diff,
       coalesce(abs(factor - CAST(adjustment_factor AS DOUBLE)) <= 0.000001, false) AS matches
FROM facs WHERE adjustment_factor IS NOT NULL"""

RIGHTS_ADJUSTMENT_FACTOR_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS},
r AS (SELECT *, (CAST(prior_close AS DOUBLE) * rights_ratio_to + CAST(rights_price AS DOUBLE) * rights_ratio_from)
                / NULLIF(CAST(rights_ratio_to AS DOUBLE) + rights_ratio_from, 0) AS terp
      FROM facs WHERE action_type = 'RIGHTS')
SELECT security_id, ex_date, prior_close AS market_price, rights_price, terp,
       terp / NULLIF(CAST(prior_close AS DOUBLE), 0) AS rights_factor
FROM r"""

PRICE_SERIES_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}
SELECT security_id, price_date, CAST(open AS DOUBLE) * cumulative_factor AS open,
       CAST(high AS DOUBLE) * cumulative_factor AS high, CAST(low AS DOUBLE) * cumulative_factor AS low,
       CAST(close AS DOUBLE) * cumulative_factor AS close, CAST(round(volume / cumulative_factor) AS BIGINT) AS volume,
       close AS unadjusted_close
FROM adj WHERE price_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"""

TOP_PERFORMERS_SQL = f"""
WITH r AS ({ROLLING_RETURNS_SQL}),
t AS (SELECT * FROM r WHERE price_date = (SELECT max(price_date) FROM r) AND return_6m IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY return_6m DESC, security_id) AS INTEGER) AS rank, security_id, price_date,
       close_price, return_6m
FROM t ORDER BY return_6m DESC, security_id LIMIT 20"""

LATEST_REVENUE_SQL = f"""
WITH {STATEMENT_VERSIONS}, {CURRENT_SECURITIES}, {FIN_FACT}
SELECT f.security_id, c.security_name, f.reporting_period_end, f.publication_date, f.revenue
FROM ffact f JOIN cur c ON f.security_id = c.security_id
ORDER BY f.reporting_period_end DESC, f.publication_date DESC, f.security_id LIMIT 20"""

TOP_REVENUE_GROWTH_SQL = f"""
WITH g AS ({REVENUE_GROWTH_SQL}), {CURRENT_SECURITIES},
ranked AS (
    SELECT c.sector, g.security_id, g.reporting_period_end, g.revenue_growth_pct,
           row_number() OVER (PARTITION BY c.sector ORDER BY g.revenue_growth_pct DESC, g.security_id,
                                                             g.reporting_period_end) AS rank
    FROM g JOIN cur c ON g.security_id = c.security_id
    WHERE g.reporting_period_end >= DATE '2023-01-01' AND g.revenue_growth_pct IS NOT NULL)
SELECT sector, CAST(rank AS INTEGER) AS rank, security_id, reporting_period_end, revenue_growth_pct
FROM ranked WHERE rank <= 10"""

IMPROVING_MARGINS_SQL = f"""
WITH r AS ({FINANCIAL_RATIOS_SQL}),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                                                  ORDER BY publication_date DESC) AS rq FROM r) WHERE rq = 1),
m AS (SELECT *, lag(ebitda_margin, 4) OVER (PARTITION BY security_id ORDER BY reporting_period_end)
                    AS ebitda_margin_4q_ago FROM q),
c AS (SELECT *, ebitda_margin - ebitda_margin_4q_ago AS margin_change FROM m
      WHERE reporting_period_end >= DATE '2023-01-01' AND ebitda_margin - ebitda_margin_4q_ago IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY margin_change DESC, security_id, reporting_period_end) AS INTEGER) AS rank,
       security_id, reporting_period_end, ebitda_margin, ebitda_margin_4q_ago, margin_change
FROM c ORDER BY margin_change DESC, security_id, reporting_period_end LIMIT 20"""

SECTOR_REVENUE_SQL = f"""
WITH {STATEMENT_VERSIONS}, {CURRENT_SECURITIES},
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                     ORDER BY publication_date DESC, arrived_at DESC, source_file DESC, hash_diff DESC) AS rn
                     FROM stmts WHERE publication_date <= DATE '2024-12-31') WHERE rn = 1)
SELECT c.sector, k.reporting_period_end, sum(k.revenue) AS total_revenue, count(*) AS num_securities
FROM k JOIN cur c ON k.security_id = c.security_id
WHERE k.reporting_period_end >= DATE '2020-01-01' GROUP BY ALL"""

FINANCIAL_METRIC_SERIES_SQL = f"""
WITH {STATEMENT_VERSIONS}
SELECT security_id, reporting_period_end, publication_date, revenue AS metric_value
FROM vault WHERE valid_to IS NULL AND reporting_period_end BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
  AND publication_date <= DATE '2022-06-30'"""

CANONICALIZE_METRICS_SQL = """
WITH names AS (SELECT metric_name, replace(lower(trim(metric_name)), '_', ' ') AS n, count(*) AS row_count
               FROM financial_metrics_long GROUP BY metric_name),
glossary(col, term, synonyms) AS (VALUES
    ('revenue', 'revenue', 'total revenue, revenue from operations, sales'),
    ('ebitda', 'ebitda', 'operating profit before depreciation'),
    ('net_income', 'net income', 'net profit, profit after tax, pat'),
    ('total_assets', 'total assets', 'assets total'),
    ('total_liabilities', 'total liabilities', 'liabilities total, total debt'),
    ('total_equity', 'total equity', 'shareholders equity, net worth, book value')),
m AS (SELECT names.metric_name, names.row_count,
             (SELECT min(col) FROM glossary WHERE term = names.n) AS exact_col,
             (SELECT min(col) FROM glossary WHERE contains(synonyms, names.n)) AS synonym_col
      FROM names)
SELECT metric_name, coalesce(exact_col, synonym_col) AS canonical_column,
       CASE WHEN exact_col IS NOT NULL THEN 'exact' WHEN synonym_col IS NOT NULL THEN 'synonym' END AS match_type,
       row_count
FROM m"""

AUDIT_QUERY_LOG_SQL = r"""
WITH q AS (SELECT DISTINCT ON (query_id) query_id, user_name, query_timestamp, lower(query_text) AS t FROM query_log),
r AS (SELECT *, list_distinct(list_concat(regexp_extract_all(t, 'from\s+(\w+\.)?(\w+)', 2),
                                          regexp_extract_all(t, 'join\s+(\w+\.)?(\w+)', 2))) AS refs,
             regexp_extract_all(t, '''(\d\d\d\d-\d\d-\d\d)''', 1) AS dates
      FROM q),
f AS (
    SELECT query_id, user_name,
           coalesce((list_contains(refs, 'fact_quarterly_financials')
                     AND NOT (contains(t, 'publication_date') OR contains(t, 'as_of_date')))
                 OR (list_contains(refs, 'vault_financials')
                     AND NOT (contains(t, 'publication_date') OR contains(t, 'valid_from') OR contains(t, 'valid_to')))
                 OR (list_contains(refs, 'dim_security') AND NOT (contains(t, 'valid_from') OR contains(t, 'valid_to')))
                 OR (list_contains(refs, 'dim_index_constituents')
                     AND NOT (contains(t, 'effective_date') OR contains(t, 'exit_date'))), false)
               AS missing_temporal_filter,
           coalesce(list_contains(refs, 'fact_daily_prices') AND list_contains(refs, 'fact_quarterly_financials')
                    AND NOT regexp_matches(t, 'publication_date\s*<=\s*price_date'), false) AS unaligned_join,
           regexp_matches(t, 'lead\s*\(') AS uses_lead,
           regexp_matches(t, 'rows\s+between[^\n\r]*following') AS uses_following,
           coalesce(list_bool_or(list_transform(dates, lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)
                                                          > CAST(query_timestamp AS DATE))), false) AS future_date,
           coalesce(list_bool_or(list_transform(refs, lambda x: NOT list_contains(
               ['fact_daily_prices', 'fact_quarterly_financials', 'fact_institutional_flows', 'dim_security',
                'dim_date', 'dim_index_constituents', 'vault_financials', 'mv_precomputed_ratios',
                'mv_rolling_returns', 'mv_current_index_constituents', 'mv_sector_aggregates',
                'mv_market_cap_rankings'], x))), false) AS unregistered
    FROM r)
SELECT * FROM f
WHERE missing_temporal_filter OR unaligned_join OR uses_lead OR uses_following OR future_date OR unregistered"""

LATE_PRICE_ROWS_SQL = """
SELECT security_id, price_date, open, high, low, close, volume, turnover, source, source_file, arrived_at
FROM price_feed WHERE arrived_at >= TIMESTAMP '2024-07-01 00:00:00' AND price_date <= DATE '2024-06-30'"""

INSERT_MISSING_PRICES_SQL = """
WITH p AS (SELECT * FROM price_feed WHERE security_id IS NOT NULL AND price_date IS NOT NULL)
SELECT security_id, price_date, open, high, low, close, volume, source_file, arrived_at
FROM p b WHERE arrived_at >= TIMESTAMP '2020-01-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM p t WHERE t.arrived_at < TIMESTAMP '2020-01-01 00:00:00'
                  AND t.security_id = b.security_id AND t.price_date = b.price_date)"""

REPLACE_FACT_RANGE_SQL = """
WITH base AS (SELECT * FROM price_feed WHERE security_id IS NOT NULL AND price_date IS NOT NULL AND close > 0),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, price_date
                          ORDER BY arrived_at DESC, close DESC, source_file DESC, volume DESC, open DESC, high DESC,
                                   low DESC) AS rn FROM base) WHERE rn = 1),
target AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, price_date
                          ORDER BY arrived_at DESC, close DESC, source_file DESC, volume DESC, open DESC, high DESC,
                                   low DESC) AS rt
                          FROM base WHERE arrived_at < TIMESTAMP '2024-01-01 00:00:00') WHERE rt = 1)
SELECT security_id, price_date, close, volume FROM target
WHERE NOT price_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
UNION ALL
SELECT security_id, price_date, close, volume FROM latest
WHERE price_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""

RETURN_STATISTICS_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT},
mkt AS (SELECT price_date, avg(price_change_pct) AS market FROM pfact GROUP BY 1),
r AS (SELECT p.*, ln(close_price / lag(close_price) OVER w) AS log_return,
             row_number() OVER (PARTITION BY p.security_id ORDER BY p.price_date DESC) AS back, m.market
      FROM pfact p LEFT JOIN mkt m ON m.price_date = p.price_date
      WINDOW w AS (PARTITION BY p.security_id ORDER BY p.price_date)),
s AS (SELECT security_id, count(log_return) AS n_returns,
             arg_max(close_price, price_date) / arg_min(close_price, price_date) - 1 AS total_return,
             stddev_samp(log_return) FILTER (WHERE back <= 60) AS volatility_60d,
             covar_samp(price_change_pct, market) FILTER (WHERE price_change_pct IS NOT NULL AND market IS NOT NULL)
                 AS cov,
             var_samp(market) FILTER (WHERE price_change_pct IS NOT NULL AND market IS NOT NULL) AS var
      FROM r GROUP BY security_id)
SELECT security_id, n_returns, total_return,
       CASE WHEN n_returns > 0 THEN power(1 + total_return, 252.0 / n_returns) - 1 END AS annualized_return,
       volatility_60d, CASE WHEN var > 0 THEN cov / var END AS beta
FROM s"""

VALUATION_RATIOS_SQL = f"""
WITH {KNOWN_PRICES}, {STATEMENT_VERSIONS},
px AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) AS rp
                      FROM known WHERE price_date <= DATE '2024-06-28') WHERE rp = 1),
st AS (SELECT * FROM stmts WHERE publication_date <= DATE '2024-06-28'),
cur_st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id
                          ORDER BY reporting_period_end DESC, publication_date DESC, arrived_at DESC, source_file DESC,
                                   hash_diff DESC) AS rs FROM st) WHERE rs = 1),
per AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                       ORDER BY publication_date DESC, arrived_at DESC, source_file DESC, hash_diff DESC) AS rq
                       FROM st) WHERE rq = 1),
b AS (SELECT p.security_id, p.price_date, s.reporting_period_end, p.close, s.ebitda, s.total_liabilities,
             s.free_cash_flow, CAST(p.close AS DOUBLE) * s.shares_outstanding AS market_cap,
             CAST(s.net_income AS DOUBLE) / NULLIF(s.shares_outstanding, 0) AS eps,
             CAST(s.total_equity AS DOUBLE) / NULLIF(s.shares_outstanding, 0) AS bvps,
             CAST(y.net_income AS DOUBLE) / NULLIF(y.shares_outstanding, 0) AS eps_1y
      FROM px p JOIN cur_st s ON p.security_id = s.security_id
      LEFT JOIN per y ON y.security_id = s.security_id
                     AND y.reporting_period_end = CAST(s.reporting_period_end - INTERVAL 12 MONTH AS DATE))
SELECT security_id, price_date, reporting_period_end, close, eps,
       CASE WHEN eps > 0 THEN CAST(close AS DOUBLE) / eps END AS pe,
       CASE WHEN bvps > 0 THEN CAST(close AS DOUBLE) / bvps END AS pb, market_cap,
       CASE WHEN ebitda > 0 THEN (market_cap + CAST(total_liabilities AS DOUBLE)) / CAST(ebitda AS DOUBLE) END
           AS ev_ebitda,
       CASE WHEN eps_1y > 0 THEN (eps / eps_1y - 1) * 100 END AS eps_growth_pct, free_cash_flow
FROM b"""

STATEMENTS.update({
    "reconcile_adjustments": RECONCILE_ADJUSTMENTS_SQL,
    "rights_adjustment_factor": RIGHTS_ADJUSTMENT_FACTOR_SQL,
    "price_series": PRICE_SERIES_SQL,
    "top_performers": TOP_PERFORMERS_SQL,
    "latest_revenue": LATEST_REVENUE_SQL,
    "top_revenue_growth": TOP_REVENUE_GROWTH_SQL,
    "improving_margins": IMPROVING_MARGINS_SQL,
    "sector_revenue": SECTOR_REVENUE_SQL,
    "financial_metric_series": FINANCIAL_METRIC_SERIES_SQL,
    "canonicalize_metrics": CANONICALIZE_METRICS_SQL,
    "audit_query_log": AUDIT_QUERY_LOG_SQL,
    "late_price_rows": LATE_PRICE_ROWS_SQL,
    "insert_missing_prices": INSERT_MISSING_PRICES_SQL,
    "replace_fact_range": REPLACE_FACT_RANGE_SQL,
    "return_statistics": RETURN_STATISTICS_SQL,
    "valuation_ratios": VALUATION_RATIOS_SQL,
})

CURRENT_MEMBERS_OF_EQX100 = f"""
mem AS (SELECT DISTINCT security_id FROM ({CURRENT_INDEX_CONSTITUENTS_SQL}) WHERE index_name = 'EQX 100')"""

LATEST_YIELD_PRINTS = """
m AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY indicator_date ORDER BY publication_date DESC,
                                                                            indicator_value DESC) AS rn
          FROM (SELECT DISTINCT * FROM macro_feed WHERE indicator_name = 'GSEC_10Y_YIELD'))
      WHERE rn = 1)"""

LATEST_MARGINS = f"""
fr AS ({FINANCIAL_RATIOS_SQL}),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                                                  ORDER BY publication_date DESC) AS rq FROM fr) WHERE rq = 1),
mt AS (SELECT *, lag(ebitda_margin, 4) OVER (PARTITION BY security_id ORDER BY reporting_period_end)
                    AS ebitda_margin_4q_ago FROM q),
lm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY reporting_period_end DESC)
                      AS rl FROM mt) WHERE rl = 1),
rr AS ({ROLLING_RETURNS_SQL}),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) AS rl2
                      FROM rr) WHERE rl2 = 1)"""

PRESET_SCREEN_SQL = f"""
WITH {CURRENT_SECURITIES}, {LATEST_MARGINS}
SELECT c.security_id, c.sector, lm.roe, lr.return_6m, lm.ebitda_margin, lm.ebitda_margin_4q_ago
FROM cur c LEFT JOIN lm ON lm.security_id = c.security_id LEFT JOIN lr ON lr.security_id = c.security_id
WHERE lr.return_6m > 0 AND lm.ebitda_margin > lm.ebitda_margin_4q_ago
ORDER BY lr.return_6m DESC, c.security_id LIMIT 100"""

MIDCAP_MOMENTUM_SQL = f"""
WITH {CURRENT_SECURITIES}, {LATEST_MARGINS}
SELECT c.security_id, c.security_name, lr.return_6m, lm.ebitda_margin, lm.ebitda_margin_4q_ago
FROM cur c LEFT JOIN lm ON lm.security_id = c.security_id LEFT JOIN lr ON lr.security_id = c.security_id
WHERE lr.return_6m > 0 AND lm.ebitda_margin > lm.ebitda_margin_4q_ago AND c.market_cap_category = 'MIDCAP'
ORDER BY lr.return_6m DESC, c.security_id LIMIT 50"""

STOCK_SCREEN_SQL = f"""
WITH {CURRENT_SECURITIES},
fr AS ({FINANCIAL_RATIOS_SQL}), g AS ({REVENUE_GROWTH_SQL}), rr AS ({ROLLING_RETURNS_SQL}),
mc AS ({MARKET_CAP_RANKINGS_SQL}),
lp AS (SELECT max(reporting_period_end) AS p FROM fr),
fp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY publication_date DESC) AS rn
                      FROM fr WHERE reporting_period_end = (SELECT p FROM lp)) WHERE rn = 1),
gp AS (SELECT * FROM g WHERE reporting_period_end = (SELECT p FROM lp)),
rp AS (SELECT * FROM rr WHERE price_date = (SELECT max(price_date) FROM rr))
SELECT c.security_id, c.security_name, c.sector, mc.market_cap, fp.roe, gp.revenue_growth_pct, rp.return_6m
FROM cur c LEFT JOIN mc ON mc.security_id = c.security_id LEFT JOIN fp ON fp.security_id = c.security_id
     LEFT JOIN gp ON gp.security_id = c.security_id LEFT JOIN rp ON rp.security_id = c.security_id
WHERE fp.roe >= 2 AND rp.return_6m >= 0 AND c.sector IN ('Financials', 'Information Technology', 'Industrials')
ORDER BY rp.return_6m DESC NULLS LAST, c.security_id LIMIT 100"""

SECTOR_PERFORMANCE_WHEN_SQL = f"""
WITH pf AS ({LOAD_FACT_DAILY_PRICES_SQL}), {CURRENT_SECURITIES}, {LATEST_YIELD_PRINTS}
SELECT c.sector, avg(p.price_change_pct) AS avg_change_pct, quantile_cont(p.price_change_pct, 0.5) AS median_change_pct,
       count(*) FILTER (WHERE p.price_change_pct > 0) AS positive_days, count(*) AS total_rows
FROM pf p JOIN cur c ON c.security_id = p.security_id
WHERE p.price_date BETWEEN CAST(DATE '2024-12-31' - INTERVAL 1825 DAY AS DATE) AND DATE '2024-12-31'
  AND p.price_change_pct IS NOT NULL
  AND p.price_date IN (SELECT indicator_date FROM m WHERE indicator_value > 7.5)
GROUP BY c.sector"""

SECTOR_VS_INDICATOR_SQL = f"""
WITH pf AS ({LOAD_FACT_DAILY_PRICES_SQL}), {CURRENT_SECURITIES}, {LATEST_YIELD_PRINTS}
SELECT month(p.price_date) AS month, avg(CAST(m.indicator_value AS DOUBLE)) AS avg_indicator,
       avg(p.price_change_pct) AS avg_change_pct
FROM pf p JOIN cur c ON c.security_id = p.security_id JOIN m ON m.indicator_date = p.price_date
WHERE c.sector = 'Financials' AND p.price_date >= DATE '2020-01-01'
GROUP BY 1"""

EQUITY_RISK_PREMIUM_SQL = f"""
WITH pf AS ({LOAD_FACT_DAILY_PRICES_SQL}), {STATEMENT_VERSIONS}, {CURRENT_SECURITIES}, {FIN_FACT},
{LATEST_YIELD_PRINTS},
pe AS (SELECT s.reporting_period_end,
              avg(CASE WHEN CAST(s.net_income AS DOUBLE) / NULLIF(s.shares_outstanding, 0) <> 0
                       THEN p.close_price / (CAST(s.net_income AS DOUBLE) / NULLIF(s.shares_outstanding, 0)) END)
                  AS avg_pe
       FROM ffact s JOIN pf p ON p.security_id = s.security_id AND p.price_date = s.reporting_period_end
       WHERE s.reporting_period_end >= DATE '2020-01-01' GROUP BY 1)
SELECT pe.reporting_period_end, m.indicator_value AS bond_yield_10y, pe.avg_pe,
       CASE WHEN pe.avg_pe <> 0 THEN 100 / pe.avg_pe - CAST(m.indicator_value AS DOUBLE) END AS equity_risk_premium
FROM pe JOIN m ON m.indicator_date = pe.reporting_period_end"""

RATE_VS_INDEX_RETURN_SQL = f"""
WITH pf AS ({LOAD_FACT_DAILY_PRICES_SQL}), {CURRENT_MEMBERS_OF_EQX100}, {LATEST_YIELD_PRINTS},
lv AS (SELECT price_date, avg(close_price) AS level FROM pf WHERE security_id IN (SELECT security_id FROM mem)
       GROUP BY 1),
lr AS (SELECT *, (level / lag(level, 21) OVER (ORDER BY price_date) - 1) * 100 AS index_return_21d FROM lv)
SELECT m.indicator_date, m.indicator_value, lr.level AS index_level, lr.index_return_21d
FROM m JOIN lr ON lr.price_date = m.indicator_date WHERE m.indicator_date >= DATE '2020-01-01'"""

FII_FLOW_DURING_DRAWDOWNS_SQL = f"""
WITH pf AS ({LOAD_FACT_DAILY_PRICES_SQL}), {CURRENT_MEMBERS_OF_EQX100},
flows AS ({LOAD_FACT_INSTITUTIONAL_FLOWS_SQL}),
lv AS (SELECT price_date, avg(close_price) AS level FROM pf
       WHERE security_id IN (SELECT security_id FROM mem)
         AND price_date BETWEEN CAST(DATE '2024-12-31' - INTERVAL 1825 DAY AS DATE) AND DATE '2024-12-31'
       GROUP BY 1),
dd AS (SELECT price_date, (level - max(level) OVER w) / max(level) OVER w * 100 AS drawdown_pct FROM lv
       WINDOW w AS (ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CAST(date_trunc('month', d.price_date) AS DATE) AS month_start, min(d.price_date) AS first_day,
       max(d.price_date) AS last_day, min(d.drawdown_pct) AS worst_drawdown_pct, sum(f.net_fii_flow) AS total_net_fii,
       avg(CAST(f.net_fii_flow AS DOUBLE)) AS avg_net_fii
FROM dd d JOIN flows f ON f.flow_date = d.price_date WHERE d.drawdown_pct <= -10 GROUP BY 1"""

TRADING_DAYS = """
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
usable AS (SELECT DISTINCT price_date FROM price_feed
           WHERE price_date >= DATE '2000-01-01' AND price_date <= CAST(arrived_at AS DATE)),
tdays AS (SELECT d FROM days
          WHERE dayofweek(d) NOT IN (0, 6)
            AND NOT ((month(d) = 1 AND day(d) = 26) OR (month(d) = 8 AND day(d) = 15) OR (month(d) = 10 AND day(d) = 2))
            AND NOT (d BETWEEN (SELECT min(price_date) FROM usable) AND (SELECT max(price_date) FROM usable)
                     AND d NOT IN (SELECT price_date FROM usable)))"""

ALIGN_MACRO_TO_TRADING_DAYS_SQL = f"""
WITH {TRADING_DAYS},
prints AS (SELECT DISTINCT * FROM macro_feed WHERE indicator_value IS NOT NULL),
names AS (SELECT DISTINCT indicator_name FROM prints),
grid AS (SELECT n.indicator_name, t.d FROM names n, tdays t WHERE t.d BETWEEN DATE '2008-01-01' AND DATE '2024-12-31'),
picked AS (
    SELECT g.indicator_name, g.d AS trading_date, p.indicator_date, p.publication_date, p.indicator_value,
           row_number() OVER (PARTITION BY g.indicator_name, g.d
                              ORDER BY p.indicator_date DESC, p.publication_date DESC, p.indicator_value DESC) AS rn
    FROM grid g JOIN prints p ON p.indicator_name = g.indicator_name AND p.publication_date <= g.d)
SELECT indicator_name, trading_date, indicator_date AS value_date, publication_date, indicator_value
FROM picked WHERE rn = 1"""

QUALITY_RULE_SUMMARY_SQL = f"""
WITH base AS (
    SELECT count(*) AS n,
           (count(*) FILTER (WHERE security_id IS NULL) > 0)::INT + (count(*) FILTER (WHERE price_date IS NULL) > 0)::INT
         + (count(*) FILTER (WHERE close IS NULL) > 0)::INT AS null_cols,
           (count(*) FILTER (WHERE open <= 0) > 0)::INT + (count(*) FILTER (WHERE high <= 0) > 0)::INT
         + (count(*) FILTER (WHERE low <= 0) > 0)::INT + (count(*) FILTER (WHERE close <= 0) > 0)::INT AS nonpos_cols
    FROM price_feed),
counts AS (
    SELECT 'required_columns' AS rule_name, 0 AS failed_count, 7 AS total_count, 'FAIL' AS bad
    UNION ALL SELECT 'null_check', null_cols, 3, 'FAIL' FROM base
    UNION ALL SELECT 'positive_values', nonpos_cols, 4, 'FAIL' FROM base
    UNION ALL SELECT 'referential_integrity', (SELECT coalesce(sum(row_count), 0) FROM ({UNKNOWN_SECURITY_ROWS_SQL})),
                     (SELECT n FROM base), 'FAIL'
    UNION ALL SELECT 'price_change', (SELECT count(*) FROM ({PRICE_CHANGE_BREACHES_SQL})), (SELECT n FROM base), 'FAIL'
    UNION ALL SELECT 'date_gap', (SELECT count(*) FROM ({TRADING_DATE_GAPS_SQL})), (SELECT n FROM base), 'WARNING'
    UNION ALL SELECT 'duplicate_check', (SELECT coalesce(sum(row_count), 0) FROM ({DUPLICATE_PRICE_KEYS_SQL})),
                     (SELECT n FROM base), 'FAIL'),
st AS (SELECT rule_name, CASE WHEN failed_count = 0 THEN 'PASS' ELSE bad END AS status,
              CAST(failed_count AS BIGINT) AS failed_count, CAST(total_count AS BIGINT) AS total_count FROM counts)
SELECT *, round((SELECT count(*) FILTER (WHERE status = 'PASS') FROM st) * 100.0 / 7, 2) AS pass_rate,
       round((SELECT count(*) FILTER (WHERE status = 'PASS') FROM st) * 100.0 / 7, 2) < 95
       OR (SELECT count(*) FILTER (WHERE status = 'FAIL') FROM st) > 0 AS is_critical
FROM st"""


def _members_as_of(as_of: str) -> str:
    return INDEX_CONSTITUENTS_AS_OF_SQL.replace("2020-06-30", as_of)


def _revenue_cagr(as_of: str) -> str:
    return REVENUE_CAGR_SQL.replace("2022-06-30", as_of)


INDEX_CAGR_RANKING_SQL = f"""
WITH mem AS (SELECT DISTINCT index_name, security_id, security_name FROM ({_members_as_of('2020-06-30')})),
cg AS ({_revenue_cagr('2020-06-30')}),
ranked AS (SELECT m.index_name, m.security_id, m.security_name, cg.cagr_pct,
                  row_number() OVER (PARTITION BY m.index_name ORDER BY cg.cagr_pct DESC, m.security_id) AS rank
           FROM mem m JOIN cg ON cg.security_id = m.security_id WHERE cg.cagr_pct IS NOT NULL)
SELECT index_name, CAST(rank AS INTEGER) AS rank, security_id, security_name, cagr_pct FROM ranked WHERE rank <= 20"""

BEST_INDEX_MEMBERS_6M_RETURN_SQL = f"""
WITH mem AS (SELECT DISTINCT index_name, security_id FROM ({_members_as_of('2020-06-30')})),
rr AS ({ROLLING_RETURNS_SQL}),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) AS rn
                      FROM rr WHERE price_date <= DATE '2020-06-30') WHERE rn = 1),
ranked AS (SELECT m.index_name, m.security_id, lr.price_date, lr.close_price, lr.return_6m,
                  row_number() OVER (PARTITION BY m.index_name ORDER BY lr.return_6m DESC, m.security_id) AS rank
           FROM mem m JOIN lr ON lr.security_id = m.security_id WHERE lr.return_6m IS NOT NULL)
SELECT index_name, CAST(rank AS INTEGER) AS rank, security_id, price_date, close_price, return_6m
FROM ranked WHERE rank <= 10"""

STATEMENTS.update({
    "preset_screen": PRESET_SCREEN_SQL,
    "midcap_momentum": MIDCAP_MOMENTUM_SQL,
    "stock_screen": STOCK_SCREEN_SQL,
    "sector_performance_when": SECTOR_PERFORMANCE_WHEN_SQL,
    "sector_vs_indicator": SECTOR_VS_INDICATOR_SQL,
    "equity_risk_premium": EQUITY_RISK_PREMIUM_SQL,
    "rate_vs_index_return": RATE_VS_INDEX_RETURN_SQL,
    "fii_flow_during_drawdowns": FII_FLOW_DURING_DRAWDOWNS_SQL,
    "align_macro_to_trading_days": ALIGN_MACRO_TO_TRADING_DAYS_SQL,
    "index_cagr_ranking": INDEX_CAGR_RANKING_SQL,
    "best_index_members_6m_return": BEST_INDEX_MEMBERS_6M_RETURN_SQL,
})

HASH_DIFF = """md5(concat_ws('|', coalesce(CAST(revenue AS VARCHAR), ''), coalesce(CAST(ebitda AS VARCHAR), ''),
                  coalesce(CAST(net_income AS VARCHAR), ''), coalesce(CAST(total_assets AS VARCHAR), ''),
                  coalesce(CAST(total_liabilities AS VARCHAR), ''), coalesce(CAST(total_equity AS VARCHAR), '')))"""

STAGE_DAILY_PRICES_SQL = """
SELECT security_id, price_date, open, high, low, close, volume, turnover, source, source_file,
       TIMESTAMP '2025-01-02 00:00:00' AS load_timestamp, 'daily_prices_etl' AS job_name
FROM price_feed WHERE price_date > DATE '2024-06-30'"""

STAGE_QUARTERLY_FINANCIALS_SQL = f"""
SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
       total_liabilities, total_equity, {HASH_DIFF} AS hash_diff, true AS is_current,
       TIMESTAMP '2025-01-02 00:00:00' AS load_timestamp, source_file, 'quarterly_financials_etl' AS job_name
FROM financial_feed"""

STAGE_INSTITUTIONAL_FLOWS_SQL = """
SELECT security_id, flow_date, fii_buy_value, fii_sell_value, dii_buy_value, dii_sell_value,
       fii_buy_value - fii_sell_value AS net_fii_flow, dii_buy_value - dii_sell_value AS net_dii_flow,
       TIMESTAMP '2025-01-02 00:00:00' AS load_timestamp, source_file, 'daily_flows_etl' AS job_name
FROM flow_feed"""

STAGE_CORPORATE_ACTIONS_SQL = """
SELECT security_id, action_type, ex_date, record_date, payment_date, split_ratio_from, split_ratio_to,
       bonus_ratio_from, bonus_ratio_to, rights_ratio_from, rights_ratio_to, dividend_amount, rights_price,
       adjustment_factor, details, TIMESTAMP '2025-01-02 00:00:00' AS load_timestamp, source_file,
       'corporate_actions_etl' AS job_name
FROM corporate_action_feed"""

STAGE_INDEX_CONSTITUENTS_SQL = """
SELECT index_name, security_id, effective_date, exit_date, is_current, weight,
       TIMESTAMP '2025-01-02 00:00:00' AS load_timestamp, 'index_constituents_etl' AS job_name
FROM index_membership"""

FINANCIAL_QUALITY_RULE_SUMMARY_SQL = """
WITH base AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE length(security_id) > 20) AS long_ids,
           count(DISTINCT (security_id, reporting_period_end, publication_date))
               FILTER (WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL
                             AND publication_date IS NOT NULL) AS expected
    FROM financial_feed),
dup AS (SELECT sum(c) AS n FROM (SELECT count(*) AS c FROM financial_feed
                                 GROUP BY security_id, reporting_period_end, publication_date HAVING count(*) > 1)),
counts AS (
    SELECT 'required_columns' AS rule_name, 0 AS failed_count, 8 AS total_count
    UNION ALL SELECT 'column_types', 0, 9
    UNION ALL SELECT 'string_length', CASE WHEN long_ids > 0 THEN 1 ELSE 0 END, 1 FROM base
    UNION ALL SELECT 'referential_integrity',
        (SELECT count(*) FROM financial_feed f WHERE f.security_id IS NULL
              OR NOT EXISTS (SELECT 1 FROM security_master m WHERE m.security_id = f.security_id)), (SELECT n FROM base)
    UNION ALL SELECT 'balance_sheet_balance',
        (SELECT count(*) FROM financial_feed
         WHERE abs(total_assets - total_liabilities - total_equity) * 100 > abs(total_assets)), (SELECT n FROM base)
    UNION ALL SELECT 'range_check',
        (SELECT count(*) FROM financial_feed WHERE NOT (revenue BETWEEN 0 AND 1000000000000)), (SELECT n FROM base)
    UNION ALL SELECT 'record_count', CASE WHEN abs(n - expected) * 10 > expected THEN 1 ELSE 0 END, 1 FROM base
    UNION ALL SELECT 'duplicate_check', coalesce((SELECT n FROM dup), 0), (SELECT n FROM base)),
st AS (SELECT rule_name, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
              CAST(failed_count AS BIGINT) AS failed_count, CAST(total_count AS BIGINT) AS total_count FROM counts)
SELECT *, round((SELECT count(*) FILTER (WHERE status = 'PASS') FROM st) * 100.0 / 8, 2) AS pass_rate,
       round((SELECT count(*) FILTER (WHERE status = 'PASS') FROM st) * 100.0 / 8, 2) < 95
       OR (SELECT count(*) FILTER (WHERE status = 'FAIL') FROM st) > 0 AS is_critical
FROM st"""

QUALITY_DASHBOARD_SQL = """
WITH rr AS (SELECT DISTINCT * FROM rule_results),
files AS (SELECT data_source, file_name, CAST(min(validation_timestamp) AS DATE) AS day,
                 count(*) FILTER (WHERE rule_status = 'PASS') * 100.0 / count(*) AS pass_rate
          FROM rr GROUP BY 1, 2),
rows_by_day AS (SELECT f.day, r.* FROM rr r JOIN files f ON f.data_source = r.data_source AND f.file_name = r.file_name)
SELECT d.day, d.data_source, count(DISTINCT d.file_name) AS files, count(DISTINCT d.rule_name) AS distinct_rules,
       (SELECT round(avg(pass_rate), 2) FROM files f WHERE f.day = d.day AND f.data_source = d.data_source)
           AS avg_pass_rate,
       count(*) FILTER (WHERE rule_status = 'FAIL') AS failures, count(*) FILTER (WHERE rule_status = 'ERROR') AS errors
FROM rows_by_day d GROUP BY d.day, d.data_source"""

BUILD_TRADING_CALENDAR_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
usable AS (SELECT DISTINCT price_date FROM price_feed
           WHERE price_date >= DATE '2000-01-01' AND price_date <= CAST(arrived_at AS DATE)),
marked AS (
    SELECT d, dayofweek(d) IN (0, 6) AS is_weekend,
           (month(d) = 1 AND day(d) = 26) OR (month(d) = 8 AND day(d) = 15) OR (month(d) = 10 AND day(d) = 2)
           OR (dayofweek(d) NOT IN (0, 6) AND d BETWEEN (SELECT min(price_date) FROM usable)
                                               AND (SELECT max(price_date) FROM usable)
               AND d NOT IN (SELECT price_date FROM usable)) AS is_holiday
    FROM days),
f AS (SELECT *, NOT is_weekend AND NOT is_holiday AS is_trading_day FROM marked)
SELECT d AS calendar_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month, day(d) AS day_of_month,
       dayofweek(d) AS day_of_week, dayofyear(d) AS day_of_year, weekofyear(d) AS week_of_year,
       monthname(d) AS month_name, dayname(d) AS day_name, is_weekend, last_day(d) = d AS is_month_end,
       last_day(d) = d AND month(d) IN (3, 6, 9, 12) AS is_quarter_end, month(d) = 12 AND day(d) = 31 AS is_year_end,
       CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS fiscal_year,
       ((month(d) + 8) % 12) // 3 + 1 AS fiscal_quarter, (month(d) + 8) % 12 + 1 AS fiscal_month,
       is_holiday, is_trading_day,
       max(CASE WHEN is_trading_day THEN d END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS previous_trading_day,
       min(CASE WHEN is_trading_day THEN d END) OVER (ORDER BY d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS next_trading_day
FROM f"""

UPSERT_VAULT_PRICES_SQL = """
WITH p AS (SELECT * FROM price_feed WHERE security_id IS NOT NULL AND price_date IS NOT NULL),
o AS (SELECT *, row_number() OVER k AS seq, lag(open) OVER k AS p_o, lag(high) OVER k AS p_h, lag(low) OVER k AS p_l,
             lag(close) OVER k AS p_c, lag(volume) OVER k AS p_v
      FROM p WINDOW k AS (PARTITION BY security_id, price_date
                          ORDER BY arrived_at, source_file, close, volume, open, high, low)),
v AS (SELECT *, arrived_at AS valid_from,
             lead(arrived_at) OVER (PARTITION BY security_id, price_date
                                    ORDER BY arrived_at, source_file, close, volume, open, high, low) AS valid_to
      FROM o WHERE seq = 1 OR open IS DISTINCT FROM p_o OR high IS DISTINCT FROM p_h OR low IS DISTINCT FROM p_l
                OR close IS DISTINCT FROM p_c OR volume IS DISTINCT FROM p_v)
SELECT security_id, price_date, open, high, low, close, volume, valid_from, valid_to, valid_to IS NULL AS is_current
FROM v"""

STATEMENTS.update({
    "stage_daily_prices": STAGE_DAILY_PRICES_SQL,
    "stage_quarterly_financials": STAGE_QUARTERLY_FINANCIALS_SQL,
    "stage_institutional_flows": STAGE_INSTITUTIONAL_FLOWS_SQL,
    "stage_corporate_actions": STAGE_CORPORATE_ACTIONS_SQL,
    "stage_index_constituents": STAGE_INDEX_CONSTITUENTS_SQL,
    "quality_dashboard": QUALITY_DASHBOARD_SQL,
    "build_trading_calendar": BUILD_TRADING_CALENDAR_SQL,
    "upsert_vault_prices": UPSERT_VAULT_PRICES_SQL,
})

VALIDATE_FINANCIAL_FILES_SQL = """
WITH f AS (SELECT * FROM financial_feed),
dups AS (SELECT DISTINCT source_file FROM f GROUP BY source_file, security_id, reporting_period_end, publication_date
         HAVING count(*) > 1),
c AS (
    SELECT source_file, count(*) AS row_count,
           (bool_or(security_id IS NULL))::INT + (bool_or(reporting_period_end IS NULL))::INT
         + (bool_or(publication_date IS NULL))::INT
         + coalesce(bool_or(reporting_period_end > DATE '2024-12-31'), false)::INT
         + coalesce(bool_or(reporting_period_end < DATE '1990-01-01'), false)::INT
         + coalesce(bool_or(publication_date < reporting_period_end), false)::INT AS error_count,
           coalesce(bool_or(abs(total_assets - total_liabilities - total_equity) > 0.01 * abs(total_assets)), false)::INT
         + coalesce(bool_or(abs(revenue) > 1000000000000), false)::INT
         + coalesce(bool_or(abs(ebitda) > 1000000000000), false)::INT
         + coalesce(bool_or(abs(net_income) > 1000000000000), false)::INT
         + coalesce(bool_or(abs(total_assets) > 1000000000000), false)::INT
         + coalesce(bool_or(abs(total_equity) > 1000000000000), false)::INT
         + coalesce(bool_or(total_assets < 0), false)::INT + coalesce(bool_or(total_equity < 0), false)::INT
           AS warnings
    FROM f GROUP BY source_file)
SELECT c.source_file, c.row_count, CAST(error_count AS BIGINT) AS error_count,
       CAST(warnings + (d.source_file IS NOT NULL)::INT AS BIGINT) AS warning_count, error_count = 0 AS is_valid
FROM c LEFT JOIN dups d ON d.source_file = c.source_file"""

QUARANTINE_FAILED_ROWS_SQL = f"""
SELECT 'prices' AS data_source, 'referential_integrity' AS rule_name, security_id, price_date, close, source_file
FROM price_feed p
WHERE security_id IS NULL OR NOT EXISTS (SELECT 1 FROM security_master m WHERE m.security_id = p.security_id)
UNION ALL
SELECT 'prices', 'price_change', security_id, price_date, close, source_file FROM (
    SELECT security_id, price_date, close, source_file,
           last_value(close IGNORE NULLS) OVER (PARTITION BY security_id ORDER BY price_date, arrived_at, close
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_close
    FROM price_feed
    WHERE security_id IS NOT NULL
      AND security_id NOT IN (SELECT security_id FROM corporate_action_feed WHERE security_id IS NOT NULL))
WHERE close IS NOT NULL AND prior_close IS NOT NULL AND abs(close - prior_close) * 100 > 50 * abs(prior_close)
UNION ALL
SELECT 'prices', 'duplicate_check', security_id, price_date, close, source_file FROM (
    SELECT *, count(*) OVER (PARTITION BY security_id, price_date) AS n FROM price_feed) WHERE n > 1"""

TABLE_PROFILE_SQL = """
SELECT 'security_master' AS table_name, count(*) AS row_count, 15 AS column_count FROM security_master
UNION ALL SELECT 'security_changes', count(*), 8 FROM security_changes
UNION ALL SELECT 'price_feed', count(*), 11 FROM price_feed
UNION ALL SELECT 'corporate_action_feed', count(*), 17 FROM corporate_action_feed
UNION ALL SELECT 'financial_feed', count(*), 26 FROM financial_feed
UNION ALL SELECT 'financial_metrics_long', count(*), 6 FROM financial_metrics_long
UNION ALL SELECT 'flow_feed', count(*), 8 FROM flow_feed
UNION ALL SELECT 'index_membership', count(*), 6 FROM index_membership
UNION ALL SELECT 'macro_feed', count(*), 7 FROM macro_feed
UNION ALL SELECT 'query_log', count(*), 11 FROM query_log
UNION ALL SELECT 'etl_runs', count(*), 15 FROM etl_runs
UNION ALL SELECT 'rule_results', count(*), 8 FROM rule_results"""

COMPACT_PRICE_TABLE_SQL = """
SELECT security_id, price_date, open, high, low, close, volume, turnover, source, source_file, arrived_at
FROM price_feed"""

MARKET_CAP_CATEGORY_SQL = f"""
WITH {KNOWN_PRICES}, {STATEMENT_VERSIONS},
u AS ({LISTED_UNIVERSE_AS_OF_SQL.replace("2020-06-30", "2024-06-28")}),
px AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) AS rp
                      FROM known WHERE price_date <= DATE '2024-06-28') WHERE rp = 1),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id
                      ORDER BY reporting_period_end DESC, publication_date DESC, arrived_at DESC, source_file DESC,
                               hash_diff DESC) AS rs
                      FROM stmts WHERE publication_date <= DATE '2024-06-28') WHERE rs = 1),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY valid_from DESC, security_key DESC)
                     AS rv FROM security_master
                     WHERE valid_from <= DATE '2024-06-28' AND (valid_to IS NULL OR DATE '2024-06-28' < valid_to))
      WHERE rv = 1),
caps AS (SELECT u.security_id, CAST(px.close AS DOUBLE) * st.shares_outstanding AS market_cap
         FROM u JOIN px ON px.security_id = u.security_id JOIN st ON st.security_id = u.security_id
         WHERE st.shares_outstanding IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY market_cap DESC, security_id) AS INTEGER) AS rank FROM caps)
SELECT r.security_id, r.market_cap, r.rank,
       CASE WHEN r.rank <= 100 THEN 'LARGECAP' WHEN r.rank <= 250 THEN 'MIDCAP' ELSE 'SMALLCAP' END AS category,
       v.market_cap_category AS stored_category
FROM ranked r LEFT JOIN v ON v.security_id = r.security_id"""

STATEMENTS.update({
    "table_profile": TABLE_PROFILE_SQL,
    "compact_price_table": COMPACT_PRICE_TABLE_SQL,
    "market_cap_category": MARKET_CAP_CATEGORY_SQL,
})

RESTATEMENT_DRIFT_SQL = f"""
WITH {STATEMENT_VERSIONS},
pub AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end, publication_date
                       ORDER BY arrived_at DESC, source_file DESC, hash_diff DESC) AS rn FROM stmts) WHERE rn = 1),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                          ORDER BY publication_date) AS r1 FROM pub) WHERE r1 = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end
                         ORDER BY publication_date DESC) AS r2 FROM pub) WHERE r2 = 1),
n AS (SELECT security_id, reporting_period_end, count(*) AS publications FROM pub GROUP BY ALL HAVING count(*) > 1)
SELECT n.security_id, n.reporting_period_end, n.publications, f.publication_date AS first_publication,
       l.publication_date AS latest_publication, f.revenue AS first_revenue, l.revenue AS latest_revenue,
       CASE WHEN f.revenue > 0 THEN (CAST(l.revenue AS DOUBLE) / CAST(f.revenue AS DOUBLE) - 1) * 100 END
           AS revenue_drift_pct,
       CASE WHEN f.net_income > 0 THEN (CAST(l.net_income AS DOUBLE) / CAST(f.net_income AS DOUBLE) - 1) * 100 END
           AS net_income_drift_pct
FROM n JOIN firsts f USING (security_id, reporting_period_end) JOIN lasts l USING (security_id, reporting_period_end)"""

STATEMENTS.update({"restatement_drift": RESTATEMENT_DRIFT_SQL})

RECONCILE_VENDOR_FINANCIALS_SQL = f"""
WITH {STATEMENT_VERSIONS},
names AS ({CANONICALIZE_METRICS_SQL}),
first_vendor AS (
    UNPIVOT (SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
                    total_liabilities, total_equity FROM vault WHERE valid_to IS NULL)
    ON revenue, ebitda, net_income, total_assets, total_liabilities, total_equity INTO NAME measure VALUE first_value),
second_vendor AS (
    SELECT m.security_id, m.reporting_period_end, m.publication_date, n.canonical_column AS measure,
           max(m.metric_value) AS second_value
    FROM financial_metrics_long m JOIN names n ON n.metric_name = m.metric_name
    WHERE m.security_id IS NOT NULL AND m.reporting_period_end IS NOT NULL AND m.publication_date IS NOT NULL
      AND n.canonical_column IS NOT NULL AND m.metric_value IS NOT NULL
    GROUP BY ALL)
SELECT security_id, reporting_period_end, publication_date, measure, first_value, second_value,
       CASE WHEN second_value IS NULL THEN 'first_only' WHEN first_value IS NULL THEN 'second_only'
            WHEN abs(second_value - first_value) * 100 <= abs(first_value) THEN 'match' ELSE 'differs' END AS status
FROM first_vendor FULL JOIN second_vendor USING (security_id, reporting_period_end, publication_date, measure)"""

RESTATED_GROWTH_DRIFT_SQL = f"""
WITH {STATEMENT_VERSIONS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY security_id, reporting_period_end ORDER BY publication_date) AS up,
           row_number() OVER (PARTITION BY security_id, reporting_period_end ORDER BY publication_date DESC) AS down
    FROM vault WHERE valid_to IS NULL),
numbered AS (
    SELECT o.security_id, o.reporting_period_end, o.publication_date AS d0, r.publication_date AS d1, r.up AS publications,
           CAST(o.revenue AS DOUBLE) AS r0, CAST(r.revenue AS DOUBLE) AS r1,
           CAST(o.net_income AS DOUBLE) AS n0, CAST(r.net_income AS DOUBLE) AS n1,
           row_number() OVER (PARTITION BY o.security_id ORDER BY o.reporting_period_end) AS period
    FROM ranked o JOIN ranked r USING (security_id, reporting_period_end) WHERE o.up = 1 AND r.down = 1),
grown AS (
    SELECT q.*, CASE WHEN b.r0 > 0 THEN (q.r0 - b.r0) / b.r0 * 100 END AS gr0,
           CASE WHEN b.r1 > 0 THEN (q.r1 - b.r1) / b.r1 * 100 END AS gr1,
           CASE WHEN b.n0 > 0 THEN (q.n0 - b.n0) / b.n0 * 100 END AS gn0,
           CASE WHEN b.n1 > 0 THEN (q.n1 - b.n1) / b.n1 * 100 END AS gn1
    FROM numbered q JOIN numbered b ON b.security_id = q.security_id AND b.period = q.period - 4
    WHERE q.publications > 1 OR b.publications > 1)
SELECT security_id, reporting_period_end, d0 AS original_publication_date, d1 AS restated_publication_date,
       gr0 AS original_revenue_growth_pct, gr1 AS restated_revenue_growth_pct, gr1 - gr0 AS revenue_growth_drift,
       gn0 AS original_net_income_growth_pct, gn1 AS restated_net_income_growth_pct, gn1 - gn0 AS net_income_growth_drift
FROM grown"""

SURVIVORSHIP_BIAS_BY_INDEX_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT},
today AS (SELECT DISTINCT index_name, security_id, true AS is_today FROM ({CURRENT_INDEX_CONSTITUENTS_SQL})),
on_day AS (
    SELECT DISTINCT m.index_name, m.security_id, p.price_date, true AS is_member
    FROM index_membership m JOIN pfact p ON p.security_id = m.security_id
     AND m.effective_date <= p.price_date AND (m.exit_date IS NULL OR p.price_date < m.exit_date)),
pairs AS (
    SELECT t.index_name, p.security_id, p.price_date FROM today t JOIN pfact p ON p.security_id = t.security_id
    UNION SELECT index_name, security_id, price_date FROM on_day),
marked AS (
    SELECT r.index_name, r.price_date, p.price_change_pct, t.is_today IS NOT NULL AS naive, d.is_member IS NOT NULL AS member
    FROM pairs r JOIN pfact p ON p.security_id = r.security_id AND p.price_date = r.price_date
    LEFT JOIN today t ON t.index_name IS NOT DISTINCT FROM r.index_name AND t.security_id = r.security_id
    LEFT JOIN on_day d ON d.index_name IS NOT DISTINCT FROM r.index_name AND d.security_id = r.security_id
                      AND d.price_date = r.price_date)
SELECT index_name, CAST(year(price_date) AS INTEGER) AS year, count(*) FILTER (naive) AS naive_rows,
       count(*) FILTER (naive AND NOT member) AS lookahead_rows, count(*) FILTER (member AND NOT naive) AS missed_rows,
       avg(price_change_pct) FILTER (naive) AS naive_change_pct, avg(price_change_pct) FILTER (member) AS true_change_pct
FROM marked GROUP BY ALL"""

FILE_FINDING_EXAMPLES_SQL = """
WITH moves AS (
    SELECT *, lag(close) OVER (PARTITION BY source_file, security_id ORDER BY price_date NULLS LAST, close NULLS LAST) AS prev
    FROM price_feed WHERE security_id IS NOT NULL AND security_id <> ''),
examples AS (
    SELECT source_file, 'price_change' AS finding, security_id, price_date AS record_date,
           (CAST(close AS DOUBLE) - CAST(prev AS DOUBLE)) / NULLIF(CAST(prev AS DOUBLE), 0) * 100 AS amount, 10 AS shown,
           row_number() OVER (PARTITION BY source_file ORDER BY security_id NULLS LAST, price_date NULLS LAST,
                              close NULLS LAST, amount NULLS LAST) AS example_no,
           count(*) OVER (PARTITION BY source_file) AS finding_rows
    FROM moves WHERE abs(close - prev) > 0.5 * prev
    UNION ALL
    SELECT source_file, 'balance_sheet', security_id, reporting_period_end,
           CAST(total_assets - total_liabilities - total_equity AS DOUBLE) AS amount, 5,
           row_number() OVER (PARTITION BY source_file ORDER BY security_id NULLS LAST, reporting_period_end NULLS LAST,
                              publication_date NULLS LAST, total_assets - total_liabilities - total_equity NULLS LAST),
           count(*) OVER (PARTITION BY source_file)
    FROM financial_feed WHERE abs(total_assets - total_liabilities - total_equity) > 0.01 * abs(total_assets))
SELECT source_file, finding, CAST(example_no AS INTEGER) AS example_no, finding_rows, security_id, record_date, amount
FROM examples WHERE example_no <= shown"""

DAILY_RESEARCH_PANEL_SQL = f"""
WITH {KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}, {FLOW_VERSIONS},
monthly AS (SELECT *, lag(close_price, 21) OVER (PARTITION BY security_id ORDER BY price_date) AS back FROM pfact),
statement AS ({ASOF_PRICES_WITH_FINANCIALS_SQL}),
yields AS (SELECT trading_day AS price_date, value AS bond_yield FROM (
    SELECT d.price_date AS trading_day, m.indicator_value AS value,
           row_number() OVER (PARTITION BY d.price_date ORDER BY m.indicator_date DESC, m.publication_date DESC,
                              m.indicator_value DESC) AS rn
    FROM (SELECT DISTINCT price_date FROM pfact) d JOIN macro_feed m ON m.publication_date <= d.price_date
    WHERE m.indicator_name = 'GSEC_10Y_YIELD' AND m.indicator_value IS NOT NULL) WHERE rn = 1),
sectors AS (SELECT * FROM (
    SELECT p.security_id, p.price_date, v.sector,
           row_number() OVER (PARTITION BY p.security_id, p.price_date ORDER BY v.valid_from DESC, v.security_key DESC) AS rn
    FROM pfact p JOIN security_master v ON v.security_id = p.security_id AND v.valid_from <= p.price_date
     AND (v.valid_to IS NULL OR p.price_date < v.valid_to)) WHERE rn = 1),
memberships AS (
    SELECT p.security_id, p.price_date, count(DISTINCT m.index_name) AS n
    FROM pfact p JOIN index_membership m ON m.security_id = p.security_id AND m.effective_date <= p.price_date
     AND (m.exit_date IS NULL OR p.price_date < m.exit_date) GROUP BY ALL),
equity AS (SELECT DISTINCT ON (security_id, reporting_period_end, publication_date) * FROM financial_feed
           ORDER BY security_id, reporting_period_end, publication_date, arrived_at DESC, source_file DESC)
SELECT p.security_id, p.price_date, s.sector, p.unadjusted_close AS close,
       CASE WHEN p.back > 0 THEN (p.close_price - p.back) / p.back * 100 END AS return_1m,
       f.reporting_period_end, f.publication_date,
       CASE WHEN e.total_equity > 0 THEN CAST(e.net_income AS DOUBLE) / CAST(e.total_equity AS DOUBLE) * 100 END AS roe,
       CASE WHEN e.revenue > 0 THEN CAST(e.net_income AS DOUBLE) / CAST(e.revenue AS DOUBLE) * 100 END AS net_margin,
       fl.fii_buy_value - fl.fii_sell_value AS net_fii_flow, y.bond_yield, coalesce(m.n, 0) AS index_count
FROM monthly p
LEFT JOIN statement f ON f.security_id = p.security_id AND f.price_date = p.price_date
LEFT JOIN equity e ON e.security_id = f.security_id AND e.reporting_period_end = f.reporting_period_end
                  AND e.publication_date = f.publication_date
LEFT JOIN sectors s ON s.security_id = p.security_id AND s.price_date = p.price_date
LEFT JOIN memberships m ON m.security_id = p.security_id AND m.price_date = p.price_date
LEFT JOIN yields y ON y.price_date = p.price_date
LEFT JOIN flv fl ON fl.security_id = p.security_id AND fl.flow_date = p.price_date AND fl.valid_to IS NULL
                AND fl.flow_date BETWEEN DATE '2012-01-01' AND DATE '2024-12-31'"""

STATEMENTS.update({
    "reconcile_vendor_financials": RECONCILE_VENDOR_FINANCIALS_SQL,
    "restated_growth_drift": RESTATED_GROWTH_DRIFT_SQL,
    "survivorship_bias_by_index": SURVIVORSHIP_BIAS_BY_INDEX_SQL,
    "file_finding_examples": FILE_FINDING_EXAMPLES_SQL,
    "daily_research_panel": DAILY_RESEARCH_PANEL_SQL,
})

_FACT = f"{KNOWN_PRICES}, {ACTIONS}, {ADJUSTED}, {CURRENT_SECURITIES}, {PRICE_FACT}"

AUDIT_INDEX_PANEL_ROWS_SQL = f"""
WITH {_FACT},
today AS (SELECT DISTINCT m.index_name, m.security_id, c.sector FROM index_membership m JOIN cur c ON m.security_id = c.security_id WHERE m.is_current),
periods AS (SELECT security_id, reporting_period_end, max(publication_date) AS publication_date FROM financial_feed
            WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL AND publication_date IS NOT NULL GROUP BY ALL),
dated AS (SELECT p.security_id, p.price_date, q.publication_date FROM pfact p ASOF LEFT JOIN periods q
          ON p.security_id = q.security_id AND p.price_date >= q.reporting_period_end),
panel AS (
    SELECT t.index_name, d.*,
           NOT EXISTS (SELECT 1 FROM index_membership i WHERE i.index_name = t.index_name AND i.security_id = d.security_id
                       AND i.effective_date <= d.price_date AND (i.exit_date IS NULL OR d.price_date < i.exit_date)) AS outside_membership,
           coalesce(d.publication_date > d.price_date, false) AS unpublished_statement,
           t.sector IS DISTINCT FROM (
               SELECT v.sector FROM security_master v WHERE v.security_id = d.security_id
               ORDER BY (v.valid_from <= d.price_date AND (v.valid_to IS NULL OR d.price_date < v.valid_to)) DESC,
                        CASE WHEN v.valid_from <= d.price_date AND (v.valid_to IS NULL OR d.price_date < v.valid_to) THEN v.valid_from END DESC,
                        v.valid_from, v.security_key LIMIT 1) AS later_sector
    FROM today t JOIN dated d ON t.security_id = d.security_id)
SELECT * FROM panel WHERE outside_membership OR unpublished_statement OR later_sector"""

TRACE_FILES_TO_MARTS_SQL = f"""
WITH {_FACT}, {STATEMENT_VERSIONS},
price_rows AS (SELECT *, row(open, high, low, close, volume) AS told FROM price_feed WHERE security_id IS NOT NULL AND price_date IS NOT NULL),
price_steps AS (SELECT *, row_number() OVER k AS seq, lag(told) OVER k AS before FROM price_rows
                WINDOW k AS (PARTITION BY security_id, price_date ORDER BY arrived_at, source_file, close, volume, open, high, low)),
price_vault AS (SELECT source_file, row_number() OVER (PARTITION BY security_id, price_date ORDER BY seq DESC) = 1 AS open_version
                FROM price_steps WHERE seq = 1 OR told IS DISTINCT FROM before),
files AS (SELECT p.security_id, p.price_date, p.close_price, min(f.source_file) AS source_file
          FROM pfact p JOIN known k ON p.security_id = k.security_id AND p.price_date = k.price_date
          JOIN price_feed f ON f.security_id = k.security_id AND f.price_date = k.price_date AND f.close = k.close AND f.arrived_at = k.arrived_at
          GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY price_date) AS n FROM files),
rested AS (SELECT DISTINCT a.security_id, a.n, b.source_file FROM numbered a JOIN numbered b ON a.security_id = b.security_id
           AND a.n - b.n IN (0, 1, 5, 21, 63, 126, 252, 756)),
attached AS (
    SELECT (SELECT struct_pack(f := s.source_file) FROM stmts s WHERE s.security_id = k.security_id AND s.publication_date <= k.price_date
            ORDER BY s.reporting_period_end DESC, s.publication_date DESC, s.arrived_at DESC, s.source_file DESC LIMIT 1) AS s FROM known k),
counts AS (
    SELECT 'prices' AS feed, source_file, 1 AS d, 0 AS o, 0 AS c, 0 AS f, 0 AS r FROM price_feed
    UNION ALL SELECT 'financials', source_file, 1, 0, 0, 0, 0 FROM financial_feed
    UNION ALL SELECT 'prices', source_file, 0, 1, CAST(open_version AS INT), 0, 0 FROM price_vault
    UNION ALL SELECT 'financials', source_file, 0, 1, CAST(valid_to IS NULL AS INT), 0, 0 FROM vault
    UNION ALL SELECT 'prices', source_file, 0, 0, 0, 1, 0 FROM files
    UNION ALL SELECT 'financials', v.source_file, 0, 0, 0, 1, 0 FROM vault v JOIN cur ON v.security_id = cur.security_id
              WHERE v.valid_to IS NULL AND reporting_period_end BETWEEN DATE '2007-01-01' AND DATE '2024-12-31'
    UNION ALL SELECT 'prices', source_file, 0, 0, 0, 0, 1 FROM rested
    UNION ALL SELECT 'financials', s.f, 0, 0, 0, 0, 1 FROM attached WHERE s IS NOT NULL)
SELECT feed, source_file, sum(d) AS delivered_rows, sum(o) AS opened_versions, sum(c) AS current_versions, sum(f) AS fact_rows,
       sum(r) AS dependent_rows FROM counts GROUP BY ALL"""

MARKET_CAP_INDEX_LEVELS_SQL = f"""
WITH {_FACT}, {STATEMENT_VERSIONS},
attached AS (
    SELECT p.security_id, p.price_date, p.unadjusted_close, p.price_change_pct,
           (SELECT struct_pack(e := s.reporting_period_end, n := s.shares_outstanding) FROM stmts s
            WHERE s.security_id = p.security_id AND s.publication_date <= p.price_date
            ORDER BY s.reporting_period_end DESC, s.publication_date DESC, s.arrived_at DESC, s.source_file DESC, s.hash_diff DESC LIMIT 1) AS s
    FROM pfact p),
caps AS (
    SELECT *, CAST(unadjusted_close AS DOUBLE) * s.n / coalesce((
        SELECT product(f.factor) FROM facs f WHERE f.security_id = a.security_id AND f.action_type IN ('SPLIT', 'BONUS') AND f.factor <> 0
        AND f.ex_date > a.s.e AND f.ex_date <= a.price_date), 1) AS cap
    FROM attached a),
weighed AS (SELECT *, lag(cap) OVER (PARTITION BY security_id ORDER BY price_date) AS weight FROM caps),
members AS (SELECT DISTINCT i.index_name, w.security_id, w.price_date, w.price_change_pct, w.weight
            FROM weighed w JOIN index_membership i ON i.security_id = w.security_id AND i.effective_date <= w.price_date
            AND (i.exit_date IS NULL OR w.price_date < i.exit_date) WHERE w.price_change_pct IS NOT NULL AND w.weight > 0),
days AS (SELECT index_name, price_date, count(*) AS members, sum(weight * price_change_pct) / sum(weight) AS index_return FROM members GROUP BY ALL)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY index_name ORDER BY price_date) AS level FROM days"""

RESULTS_EVENT_STUDY_SQL = f"""
WITH {_FACT}, {STATEMENT_VERSIONS},
facts AS (SELECT v.* FROM vault v JOIN cur ON v.security_id = cur.security_id
          WHERE v.valid_to IS NULL AND reporting_period_end BETWEEN DATE '2007-01-01' AND DATE '2024-12-31'),
events AS (SELECT security_id, reporting_period_end, min(publication_date) AS published, arg_min(struct_pack(n := net_income), publication_date).n AS income
           FROM facts GROUP BY ALL),
judged AS (SELECT e.*, (SELECT f.net_income FROM facts f WHERE f.security_id = e.security_id AND f.publication_date <= e.published
                        AND f.reporting_period_end = CAST(e.reporting_period_end - INTERVAL 1 YEAR AS DATE)
                        ORDER BY f.publication_date DESC LIMIT 1) AS base FROM events e),
moves AS (SELECT security_id, price_date, row_number() OVER (PARTITION BY security_id ORDER BY price_date) AS n,
                 price_change_pct - median(price_change_pct) OVER (PARTITION BY price_date) AS abnormal FROM pfact),
placed AS (SELECT j.*, (SELECT min(n) FROM moves m WHERE m.security_id = j.security_id
                        AND m.price_date BETWEEN j.published AND j.published + INTERVAL 7 DAY) AS day_0 FROM judged j),
around AS (
    SELECT CASE WHEN p.income > p.base THEN 'up' WHEN p.income < p.base THEN 'down' ELSE 'other' END AS surprise, CAST(m.n - p.day_0 AS INT) AS event_day,
           m.abnormal, sum(m.abnormal) OVER (PARTITION BY p.security_id, p.reporting_period_end ORDER BY m.n) AS cumulative
    FROM placed p JOIN moves m ON m.security_id = p.security_id AND m.n BETWEEN p.day_0 - 10 AND p.day_0 + 20)
SELECT surprise, event_day, count(*) AS events, median(abnormal) AS median_abnormal, median(cumulative) AS median_cumulative
FROM around WHERE abnormal IS NOT NULL GROUP BY ALL"""

STATEMENTS.update({
    "audit_index_panel_rows": AUDIT_INDEX_PANEL_ROWS_SQL,
    "trace_files_to_marts": TRACE_FILES_TO_MARTS_SQL,
    "market_cap_index_levels": MARKET_CAP_INDEX_LEVELS_SQL,
    "results_event_study": RESULTS_EVENT_STUDY_SQL,
})

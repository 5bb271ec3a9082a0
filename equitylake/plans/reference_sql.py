"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (``bar_feed``, ``macro_obs``, ``prediction_log`` ...). They
restate the cleaning rules and the results in plain SQL, row by row, and serve as
an independent check of the Spark plans in the tests.
"""

from __future__ import annotations

# Cleaned bars: normalised ticker, no null/NaN price or volume, first landed row per key.
BARS_CTE = r"""
feed AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, date, open, high, low, close, volume,
         batch_id, received_at
  FROM bar_feed
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)),
bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY received_at, batch_id, open, high, low, close, volume) AS rn_
    FROM feed) WHERE rn_ = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM bars)
"""

# Macro observations: mapped ids, UTC date, earliest vintage per (date, indicator).
MACRO_CTE = r"""
macro AS (
  SELECT date, indicator, value FROM (
    SELECT CAST(timezone('UTC', observed_at) AS DATE) AS date,
           CASE series_id WHEN 'GDP' THEN 'GDP' WHEN 'UNRATE' THEN 'UNRATE' WHEN 'CPIAUCSL' THEN 'CPI'
                          WHEN 'FEDFUNDS' THEN 'INTEREST_RATE' WHEN 'DCOILWTICO' THEN 'OIL_PRICE' END AS indicator,
           value,
           row_number() OVER (PARTITION BY CAST(timezone('UTC', observed_at) AS DATE), series_id
                              ORDER BY received_at, value) AS rn_
    FROM macro_obs
    WHERE series_id IN ('GDP', 'UNRATE', 'CPIAUCSL', 'FEDFUNDS', 'DCOILWTICO')
      AND value IS NOT NULL AND NOT isnan(value)) WHERE rn_ = 1)
"""

# Predictions: exact repeats once, then the latest created_at / highest confidence per key;
# remaining ties go to the row with the greater values, filled outcomes before missing ones.
PREDS_CTE = r"""
preds AS (
  SELECT * FROM (SELECT DISTINCT * FROM prediction_log)
  QUALIFY row_number() OVER (PARTITION BY ticker, prediction_date, model_version
                             ORDER BY created_at DESC, confidence DESC, predicted_label DESC,
                                      predicted_probs_buy DESC, predicted_probs_hold DESC, predicted_probs_sell DESC,
                                      prediction_horizon_days DESC NULLS LAST, actual_label DESC NULLS LAST,
                                      actual_return DESC NULLS LAST, is_correct DESC NULLS LAST) = 1)
"""

SMA_SQL = """
SELECT ticker, date,
  CASE WHEN rn >= 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN rn >= 50 THEN avg(close) OVER w50 END AS sma_50,
  CASE WHEN rn >= 200 THEN avg(close) OVER w200 END AS sma_200,
  CASE WHEN rn >= 20 THEN avg(volume) OVER w20 END AS volume_sma_20
FROM ranked
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

SMA_PARTIAL_SQL = """
SELECT ticker, date,
  avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5,
  avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
  avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
  avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS sma_200
FROM ranked
"""

_GAINS = """
g AS (SELECT *, greatest(coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0), 0) AS gain,
             greatest(-coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0), 0) AS loss
      FROM ranked)
"""

RSI_SQL = """
, m AS (SELECT ticker, date, rn,
          avg(gain) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gm,
          avg(loss) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS lm
        FROM g)
SELECT ticker, date,
  CASE WHEN rn < 14 THEN NULL WHEN lm = 0 AND gm > 0 THEN 100.0 WHEN lm = 0 THEN NULL
       ELSE 100 - 100 / (1 + gm / lm) END AS rsi_14
FROM m
"""

RSI_PARTIAL_SQL = """
, m AS (SELECT ticker, date,
          avg(gain) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
          avg(loss) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14,
          avg(gain) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS g7,
          avg(loss) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS l7
        FROM g)
SELECT ticker, date,
  CASE WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) ELSE 50.0 END AS rsi_14,
  CASE WHEN l7 > 0 THEN 100 - 100 / (1 + g7 / l7) ELSE 50.0 END AS rsi_7
FROM m
"""

_TRUE_RANGE = """
t AS (SELECT *, greatest(high - low,
                         coalesce(abs(high - lag(close) OVER (PARTITION BY ticker ORDER BY date)), high - low),
                         coalesce(abs(low - lag(close) OVER (PARTITION BY ticker ORDER BY date)), high - low)) AS tr
      FROM ranked)
"""

ATR_SQL = """
SELECT ticker, date,
  CASE WHEN rn >= 14 THEN avg(tr) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS atr_14
FROM t
"""

ATR_PARTIAL_SQL = """
SELECT ticker, date, a AS atr_14, a / nullif(close, 0) * 100 AS atr_pct FROM (
  SELECT ticker, date, close,
    avg(tr) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS a FROM t)
"""

MOMENTUM_SQL = """
SELECT ticker, date,
  close / nullif(lag(close, 10) OVER w, 0) - 1 AS momentum_10,
  close / nullif(lag(close, 20) OVER w, 0) - 1 AS momentum_20
FROM ranked WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

MOMENTUM_RETURNS_SQL = """
SELECT ticker, date,
  coalesce(close / nullif(lag(close, 5) OVER w, 0) - 1, 0) AS momentum_5,
  coalesce(close / nullif(lag(close, 10) OVER w, 0) - 1, 0) AS momentum_10,
  coalesce(close / nullif(lag(close, 20) OVER w, 0) - 1, 0) AS momentum_20,
  close / nullif(lag(close, 1) OVER w, 0) - 1 AS return_1d,
  close / nullif(lag(close, 5) OVER w, 0) - 1 AS return_5d,
  close / nullif(lag(close, 20) OVER w, 0) - 1 AS return_20d
FROM ranked WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

_RETURNS = """
r AS (SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM ranked)
"""

VOLATILITY_SQL = """
SELECT ticker, date,
  CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility_20
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

VOLATILITY_PARTIAL_SQL = """
SELECT ticker, date,
  coalesce(stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS volatility_10,
  coalesce(stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) AS volatility_20,
  coalesce(stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW), 0) AS volatility_60
FROM r
"""

BOLLINGER_SQL = """
, b AS (SELECT ticker, date, close,
          avg(close) OVER w AS mid,
          CASE WHEN rn >= 20 THEN stddev_samp(close) OVER w END AS sd
        FROM ranked WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date, mid + 2 * sd AS bb_upper, mid AS bb_middle, mid - 2 * sd AS bb_lower,
  ((mid + 2 * sd) - (mid - 2 * sd)) / nullif(mid, 0) AS bb_width,
  (close - (mid - 2 * sd)) / nullif((mid + 2 * sd) - (mid - 2 * sd), 0) AS bb_position
FROM b
"""

STOCHASTIC_SQL = """
, k AS (SELECT ticker, date, rn,
          CASE WHEN rn >= 14 THEN 100 * (close - min(low) OVER w) / nullif(max(high) OVER w - min(low) OVER w, 0) END AS k
        FROM ranked WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, date, coalesce(k, 50) AS stoch_k,
  coalesce(CASE WHEN count(k) OVER w3 = 3 THEN avg(k) OVER w3 END, 50) AS stoch_d
FROM k WINDOW w3 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

VOLUME_INDICATORS_SQL = """
, d AS (SELECT *, coalesce(sign(close - lag(close) OVER (PARTITION BY ticker ORDER BY date)) * volume, 0) AS sv
        FROM ranked),
o AS (SELECT ticker, date, volume,
          avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vs,
          sum(sv) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
        FROM d)
SELECT ticker, date, vs AS volume_sma_20, volume / nullif(vs, 0) AS volume_ratio, CAST(obv AS DOUBLE) AS obv,
  avg(obv) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS obv_ma
FROM o
"""

VWAP_SQL = """
SELECT ticker, date,
  sum((high + low + close) / 3 * volume) OVER w / nullif(sum(volume) OVER w, 0) AS vwap,
  (close - low) / nullif(high - low + 1e-10, 0) AS price_position
FROM ranked WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

YEAR_END_CLOSE_SQL = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, max(date) AS date, arg_max(close, date) AS close
FROM bars GROUP BY ticker, year(date)
"""

INGEST_RAW_BARS_SQL = "SELECT * FROM bars"

INGEST_FACT_BARS_SQL = "SELECT * FROM bars WHERE ticker IN (SELECT ticker FROM companies)"

INGEST_MACRO_SQL = "SELECT * FROM macro"

LOAD_DATE_DIMENSION_SQL = """
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
  CAST((isodow(date) - 1) AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM (SELECT DISTINCT date FROM bars)
"""

LOAD_COMPANY_DIMENSION_SQL = """
SELECT ticker, name, sector, industry, market_cap FROM companies
UNION ALL
SELECT DISTINCT ticker, NULL, NULL, NULL, NULL FROM bars WHERE ticker NOT IN (SELECT ticker FROM companies)
"""

UPSAMPLE_DAILY_SQL = """
, s AS (SELECT indicator, date, value, lead(date) OVER (PARTITION BY indicator ORDER BY date) AS nxt FROM macro)
SELECT indicator, CAST(d AS DATE) AS date, value
FROM s, LATERAL (SELECT unnest(generate_series(s.date, coalesce(s.nxt - 1, s.date), INTERVAL 1 DAY)) AS d)
"""

LABELS_SQL = """
, f AS (SELECT ticker, date, (lead(close, 30) OVER w - close) / nullif(close, 0) AS fr,
          count(*) OVER (PARTITION BY ticker) AS n
        FROM ranked WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, fr AS forward_return_30d,
  CASE WHEN fr > 0.05 THEN 'BUY' WHEN fr < -0.02 THEN 'SELL' ELSE 'HOLD' END AS label,
  fr IS NOT NULL AS is_valid
FROM f WHERE n > 30
"""

LABEL_DISTRIBUTION_SQL = LABELS_SQL.replace(
    "SELECT ticker, date, fr AS forward_return_30d,", ", l AS (SELECT ticker, date, fr AS forward_return_30d,"
).replace("FROM f WHERE n > 30", "FROM f WHERE n > 30)") + """
SELECT c.label, CAST(count(l.label) AS BIGINT) AS rows_all, CAST(count(l.label) FILTER (WHERE l.is_valid) AS BIGINT) AS rows_valid
FROM (VALUES ('BUY'), ('HOLD'), ('SELL')) c(label) LEFT JOIN l ON l.label = c.label GROUP BY c.label
"""

LATEST_PREDICTION_SQL = """
SELECT ticker, prediction_date, predicted_label, confidence, predicted_probs_buy, predicted_probs_hold,
       predicted_probs_sell, model_version
FROM preds QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY prediction_date DESC, model_version DESC) = 1
"""

PREDICTION_HISTORY_SQL = """
SELECT ticker, prediction_date, model_version, rank, predicted_label, confidence, predicted_probs_buy,
       predicted_probs_hold, predicted_probs_sell FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY prediction_date DESC, model_version DESC) AS INTEGER) AS rank
  FROM preds) WHERE rank <= 30
"""

PREDICTION_LEADERBOARD_SQL = """
SELECT ticker, model_version, prediction_date,
  CAST(row_number() OVER (ORDER BY confidence DESC, ticker, model_version) AS INTEGER) AS rank,
  predicted_label, confidence, predicted_probs_buy, predicted_probs_hold, predicted_probs_sell
FROM preds WHERE prediction_date = (SELECT max(prediction_date) FROM preds)
"""

ACTIONABLE_PREDICTIONS_SQL = """
SELECT ticker, model_version, predicted_label, confidence,
  CAST(row_number() OVER (ORDER BY confidence DESC, ticker, model_version) AS INTEGER) AS rank
FROM preds WHERE prediction_date = (SELECT max(prediction_date) FROM preds) AND confidence > 0.6
"""

CONFIDENCE_TIMELINE_SQL = """
SELECT ticker, prediction_date, model_version, predicted_label, confidence,
  CAST(row_number() OVER (PARTITION BY ticker ORDER BY prediction_date, model_version) AS INTEGER) AS seq
FROM preds WHERE prediction_date >= (SELECT max(prediction_date) FROM preds) - INTERVAL 60 DAY
"""

PROBABILITY_BREAKDOWN_SQL = """
, l AS (""" + LATEST_PREDICTION_SQL + """)
SELECT ticker, 'BUY' AS class, predicted_probs_buy AS probability, prediction_date, model_version FROM l
UNION ALL SELECT ticker, 'HOLD', predicted_probs_hold, prediction_date, model_version FROM l
UNION ALL SELECT ticker, 'SELL', predicted_probs_sell, prediction_date, model_version FROM l
"""

ACCURACY_OVERALL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE is_correct) AS BIGINT) AS correct,
  count(*) FILTER (WHERE is_correct) / nullif(count(*), 0) AS accuracy
FROM preds WHERE actual_label IS NOT NULL
"""

ACCURACY_BY_LABEL_SQL = """
SELECT predicted_label, CAST(count(*) AS BIGINT) AS predictions,
  CAST(count(*) FILTER (WHERE is_correct) AS BIGINT) AS correct, CAST(count(is_correct) AS BIGINT) AS evaluated,
  count(*) FILTER (WHERE is_correct) / nullif(count(is_correct), 0) AS accuracy,
  CAST(round(CAST(100 * count(*) FILTER (WHERE is_correct) AS DECIMAL(30, 10)) / count(*), 1) AS DOUBLE) AS accuracy_pct
FROM preds WHERE actual_label IS NOT NULL GROUP BY predicted_label
"""

CONFUSION_MATRIX_SQL = """
, e AS (SELECT * FROM preds WHERE actual_label IS NOT NULL)
SELECT v.model_version, a.l AS actual_label, p.l AS predicted_label,
  CAST(count(e.ticker) AS BIGINT) AS count
FROM (SELECT DISTINCT model_version FROM e) v
CROSS JOIN (VALUES ('BUY'), ('HOLD'), ('SELL')) a(l) CROSS JOIN (VALUES ('BUY'), ('HOLD'), ('SELL')) p(l)
LEFT JOIN e ON e.model_version = v.model_version AND e.actual_label = a.l AND e.predicted_label = p.l
GROUP BY 1, 2, 3
"""

INTEREST_RATE_IMPACT_SQL = """
, j AS (SELECT b.ticker, b.close, m.value FROM bars b
        JOIN macro m ON m.indicator = 'INTEREST_RATE' AND date_trunc('month', m.date) = date_trunc('month', b.date)
        WHERE b.ticker IN (SELECT ticker FROM companies))
SELECT ticker, CAST(count(*) AS BIGINT) AS pairs,
  covar_samp(close, value) / nullif(stddev_samp(close) * stddev_samp(value), 0) AS correlation
FROM j GROUP BY ticker
"""

INFLATION_VS_VOLATILITY_SQL = """
, j AS (SELECT b.ticker, b.date, b.close, m.value AS inflation FROM bars b
        JOIN macro m ON m.indicator = 'CPI' AND date_trunc('month', m.date) = date_trunc('month', b.date)
        WHERE b.ticker IN (SELECT ticker FROM companies)),
r2 AS (SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date, inflation), 0) - 1 AS ret FROM j)
SELECT ticker, date, inflation,
  CASE WHEN count(ret) OVER w = 10 THEN stddev_samp(ret) OVER w END AS volatility
FROM r2 WINDOW w AS (PARTITION BY ticker ORDER BY date, inflation ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

MACRO_PREDICTION_SIGNAL_SQL = """
, j AS (SELECT b.ticker, b.date, b.close, i.value AS rate, c.value AS cpi FROM bars b
        JOIN macro i ON i.indicator = 'INTEREST_RATE' AND date_trunc('month', i.date) = date_trunc('month', b.date)
        JOIN macro c ON c.indicator = 'CPI' AND date_trunc('month', c.date) = date_trunc('month', b.date)
        WHERE b.ticker IN (SELECT ticker FROM companies)),
r2 AS (SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date, rate, cpi), 0) - 1 AS ret FROM j)
SELECT ticker, CAST(count(*) AS BIGINT) AS pairs,
  covar_samp(ret, rate) / nullif(stddev_samp(ret) * stddev_samp(rate), 0) AS corr_interest_rate,
  covar_samp(ret, cpi) / nullif(stddev_samp(ret) * stddev_samp(cpi), 0) AS corr_inflation
FROM r2 WHERE ret IS NOT NULL GROUP BY ticker
"""

STORE_HEALTH_SQL = """
, t AS (SELECT ticker, count(*) AS n FROM bars GROUP BY ticker),
p AS (SELECT ticker, count(*) AS n FROM prediction_log GROUP BY ticker)
SELECT coalesce(t.ticker, p.ticker) AS ticker, CAST(coalesce(t.n, 0) AS BIGINT) AS technical_rows,
  CAST(coalesce(p.n, 0) AS BIGINT) AS predictions
FROM t FULL JOIN p ON t.ticker = p.ticker
"""

RECENT_BARS_SQL = """
SELECT ticker, date, rank, open, high, low, close, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS rank FROM bars)
WHERE rank <= 100
"""

PRICE_SUMMARY_SQL = """
, r AS (""" + RECENT_BARS_SQL + """)
SELECT ticker, max(close) FILTER (WHERE rank = 1) AS last_close,
  max(volume) FILTER (WHERE rank = 1) / 1e6 AS volume_millions, CAST(count(*) AS BIGINT) AS bars,
  (max(close) FILTER (WHERE rank = 1) - max(close) FILTER (WHERE rank = 30))
    / nullif(max(close) FILTER (WHERE rank = 30), 0) * 100 AS change_30d_pct
FROM r GROUP BY ticker
"""

BARS_FOR_WINDOW_SQL = "SELECT * FROM bars WHERE date >= DATE '2020-01-01' AND date < DATE '2024-01-01'"

VALUATION_FEATURES_SQL = """
SELECT b.ticker, b.date, v.pe_ratio, v.eps, v.market_cap, v.dividend_yield, v.beta, v.week52_high, v.week52_low
FROM bars b LEFT JOIN (SELECT DISTINCT * FROM valuation_snapshots) v ON v.ticker = b.ticker AND v.date = b.date
"""

_QUERIES = {
    "sma": ([BARS_CTE], SMA_SQL),
    "sma_partial": ([BARS_CTE], SMA_PARTIAL_SQL),
    "rsi": ([BARS_CTE, _GAINS], RSI_SQL),
    "rsi_partial": ([BARS_CTE, _GAINS], RSI_PARTIAL_SQL),
    "atr": ([BARS_CTE, _TRUE_RANGE], ATR_SQL),
    "atr_partial": ([BARS_CTE, _TRUE_RANGE], ATR_PARTIAL_SQL),
    "momentum": ([BARS_CTE], MOMENTUM_SQL),
    "momentum_returns": ([BARS_CTE], MOMENTUM_RETURNS_SQL),
    "volatility": ([BARS_CTE, _RETURNS], VOLATILITY_SQL),
    "volatility_partial": ([BARS_CTE, _RETURNS], VOLATILITY_PARTIAL_SQL),
    "bollinger_bands": ([BARS_CTE], BOLLINGER_SQL),
    "stochastic": ([BARS_CTE], STOCHASTIC_SQL),
    "volume_indicators": ([BARS_CTE], VOLUME_INDICATORS_SQL),
    "vwap_price_position": ([BARS_CTE], VWAP_SQL),
    "year_end_close": ([BARS_CTE], YEAR_END_CLOSE_SQL),
    "ingest_raw_bars": ([BARS_CTE], INGEST_RAW_BARS_SQL),
    "ingest_fact_bars": ([BARS_CTE], INGEST_FACT_BARS_SQL),
    "ingest_macro": ([MACRO_CTE], INGEST_MACRO_SQL),
    "load_date_dimension": ([BARS_CTE], LOAD_DATE_DIMENSION_SQL),
    "load_company_dimension": ([BARS_CTE], LOAD_COMPANY_DIMENSION_SQL),
    "upsample_daily": ([MACRO_CTE], UPSAMPLE_DAILY_SQL),
    "refresh_labels": ([BARS_CTE], LABELS_SQL),
    "label_distribution": ([BARS_CTE], LABEL_DISTRIBUTION_SQL),
    "latest_prediction": ([PREDS_CTE], LATEST_PREDICTION_SQL),
    "prediction_history": ([PREDS_CTE], PREDICTION_HISTORY_SQL),
    "prediction_leaderboard": ([PREDS_CTE], PREDICTION_LEADERBOARD_SQL),
    "actionable_predictions": ([PREDS_CTE], ACTIONABLE_PREDICTIONS_SQL),
    "confidence_timeline": ([PREDS_CTE], CONFIDENCE_TIMELINE_SQL),
    "probability_breakdown": ([PREDS_CTE], PROBABILITY_BREAKDOWN_SQL),
    "accuracy_overall": ([PREDS_CTE], ACCURACY_OVERALL_SQL),
    "accuracy_by_label": ([PREDS_CTE], ACCURACY_BY_LABEL_SQL),
    "confusion_matrix": ([PREDS_CTE], CONFUSION_MATRIX_SQL),
    "interest_rate_impact": ([BARS_CTE, MACRO_CTE], INTEREST_RATE_IMPACT_SQL),
    "inflation_vs_volatility": ([BARS_CTE, MACRO_CTE], INFLATION_VS_VOLATILITY_SQL),
    "macro_prediction_signal": ([BARS_CTE, MACRO_CTE], MACRO_PREDICTION_SIGNAL_SQL),
    "store_health": ([BARS_CTE], STORE_HEALTH_SQL),
    "recent_bars": ([BARS_CTE], RECENT_BARS_SQL),
    "price_summary": ([BARS_CTE], PRICE_SUMMARY_SQL),
    "bars_for_window": ([BARS_CTE], BARS_FOR_WINDOW_SQL),
    "valuation_features": ([BARS_CTE], VALUATION_FEATURES_SQL),
}


def reference_names() -> list[str]:
    return list(_QUERIES)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``: its common table expressions, then the body."""
    ctes, body = _QUERIES[name]
    body = body.strip()
    head = "WITH " + ",".join(c.strip() for c in ctes)
    if body.startswith(","):
        return f"{head}\n{body}"
    return f"{head}\nSELECT * FROM ({body})"

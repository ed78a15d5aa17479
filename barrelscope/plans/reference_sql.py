"""Reference SQL (DuckDB dialect) stating what several jobs return, over the delivered
tables registered as views under their own names. Tests run these against the Spark jobs.

Each constant is named for what it computes; all build on the clean bar resolution:
latest load per (symbol, date), NaN as null, rows with a close.
"""

CLEAN_BARS = """
WITH typed AS (
  SELECT i.symbol, b.date, b.loaded_at,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume
  FROM price_bars b JOIN instruments i ON b.ticker = i.ticker),
resolved AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC, close DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM typed) WHERE rn = 1),
clean AS (SELECT symbol, date, open, high, low, close, volume, loaded_at FROM resolved WHERE close IS NOT NULL)
"""

INGESTED_BARS_SQL = CLEAN_BARS + """
SELECT symbol, date, open, high, low, close, volume, loaded_at,
       (coalesce(close <= 0, true) OR coalesce(high < low, false) OR coalesce(volume < 0, false)) AS bad
FROM resolved
"""

CALENDAR_PARTS_SQL = CLEAN_BARS + """
SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM clean
"""

SERIES_RETURNS_SQL = CLEAN_BARS + """
SELECT symbol, date, close,
  close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS return_1d,
  close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS return_5d,
  close / NULLIF(lag(close, 20) OVER w, 0) - 1 AS return_20d,
  close - lag(close, 10) OVER w AS momentum_10,
  close - lag(close, 30) OVER w AS momentum_30,
  lead(close, 1) OVER w / NULLIF(close, 0) - 1 AS target_return_1d
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

MOVING_AVERAGES_SQL = CLEAN_BARS + """
, m AS (
  SELECT symbol, date,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 5
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma_5,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 50
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 200
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS ma_200
  FROM clean)
SELECT symbol, date, ma_5, ma_20, ma_50, ma_200,
       CAST(coalesce(ma_5 > ma_20, false) AS INTEGER) AS ma_5_20_cross,
       CAST(coalesce(ma_50 > ma_200, false) AS INTEGER) AS ma_50_200_cross
FROM m
"""

ANNUALISED_VOLATILITY_SQL = CLEAN_BARS + """
, r AS (SELECT symbol, date, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r FROM clean)
SELECT symbol, date,
  CASE WHEN count(r) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20
       THEN stddev_samp(r) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) END
       AS volatility_20d,
  CASE WHEN count(r) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 60
       THEN stddev_samp(r) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) * sqrt(252) END
       AS volatility_60d
FROM r
"""

SIMPLE_RSI_SQL = CLEAN_BARS + """
, d AS (SELECT symbol, date, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS d FROM clean),
g AS (
  SELECT symbol, date,
    CASE WHEN count(*) OVER w >= 14 THEN avg(greatest(d, 0)) OVER w END AS g,
    CASE WHEN count(*) OVER w >= 14 THEN avg(greatest(-d, 0)) OVER w END AS l
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, 100 * g / NULLIF(g + l, 0) AS rsi_14 FROM g
"""

BOLLINGER_BANDS_SQL = CLEAN_BARS + """
, b AS (
  SELECT symbol, date, close,
    CASE WHEN count(close) OVER w >= 20 THEN avg(close) OVER w END AS bb_middle,
    CASE WHEN count(close) OVER w >= 20 THEN stddev_samp(close) OVER w END AS s
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, date, bb_middle, bb_middle + 2 * s AS bb_upper, bb_middle - 2 * s AS bb_lower,
       (close - (bb_middle - 2 * s)) / NULLIF((bb_middle + 2 * s) - (bb_middle - 2 * s), 0) AS bb_position
FROM b
"""

DRAWDOWN_AND_LONG_MEAN_SQL = CLEAN_BARS + """
, p AS (
  SELECT symbol, date, close,
    CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) >= 20
         THEN max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) END AS peak,
    CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 50
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS m
  FROM clean)
SELECT symbol, date, (close - peak) / NULLIF(peak, 0) AS drawdown, (close - m) / NULLIF(m, 0) AS price_vs_ma200 FROM p
"""

COMPANION_SPREAD_SQL = CLEAN_BARS + """
SELECT c.symbol, c.date, i.companion, o.close - c.close AS spread
FROM clean c LEFT JOIN instruments i ON c.symbol = i.symbol
LEFT JOIN clean o ON o.symbol = i.companion AND o.date = c.date
"""

ALIGNED_CLOSES_SQL = CLEAN_BARS + """
SELECT date,
  max(CASE WHEN symbol = 'WTX' THEN close END) AS WTX_close,
  max(CASE WHEN symbol = 'BRX' THEN close END) AS BRX_close,
  max(CASE WHEN symbol = 'VLX' THEN close END) AS VLX_close,
  max(CASE WHEN symbol = 'NGX' THEN close END) AS NGX_close
FROM clean WHERE symbol IN ('WTX', 'BRX', 'VLX', 'NGX') GROUP BY date
"""

SERIES_AGE_SQL = CLEAN_BARS + """
, last AS (SELECT symbol, max(date) AS last_date FROM clean GROUP BY symbol)
SELECT symbol, last_date, CAST(date_diff('day', last_date, (SELECT max(last_date) FROM last)) AS INTEGER) AS age_days,
       date_diff('day', last_date, (SELECT max(last_date) FROM last)) > 3 AS stale
FROM last
"""

NEXT_WEEKDAYS_SQL = CLEAN_BARS + """
, last AS (SELECT symbol, max(date) AS d FROM clean GROUP BY symbol),
s AS (SELECT symbol, d, CAST(isodow(d) - 1 AS INTEGER) AS wd, CAST(h AS INTEGER) AS step FROM last, range(1, 6) t(h))
SELECT symbol, step,
  CAST(d + to_days(CAST(step + 2 * floor((least(wd, 4) + step) / 5) - greatest(wd - 4, 0) AS INTEGER)) AS DATE) AS date
FROM s
"""

TREND_BASELINE_SQL = CLEAN_BARS + """
, p AS (
  SELECT symbol, date, close, lag(close, 4) OVER w AS l4, lag(close, 19) OVER w AS l19,
         count(*) OVER (PARTITION BY symbol) AS n,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS back
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)),
last AS (SELECT symbol, date AS d, close, ((close - l4) / 5 + (close - l19) / 20) / 2 AS slope,
                CAST(isodow(date) - 1 AS INTEGER) AS wd
         FROM p WHERE back = 1 AND n >= 20)
SELECT symbol, CAST(h AS INTEGER) AS step,
  CAST(d + to_days(CAST(h + 2 * floor((least(wd, 4) + h) / 5) - greatest(wd - 4, 0) AS INTEGER)) AS DATE) AS date,
  round(close + h * slope, 2) AS price
FROM last, range(1, 6) t(h)
"""

TREND_BACKTEST_SQL = CLEAN_BARS + """
, p AS (
  SELECT symbol, date, close, lag(close, 20) OVER w AS b, lag(close, 25) OVER w AS l25, lag(close, 40) OVER w AS l40,
         count(*) OVER (PARTITION BY symbol) AS n,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS back
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, close AS actual, b + ((b - l25) / 5 + (b - l40) / 20) / 2 AS predicted,
       close - (b + ((b - l25) / 5 + (b - l40) / 20) / 2) AS error
FROM p WHERE back <= 20 AND n >= 60
"""

DELIVERY_DEFECTS_SQL = """
WITH canon AS (
  SELECT ticker, date, loaded_at,
         CASE WHEN isnan(open) THEN 'NaN' ELSE CAST(open AS VARCHAR) END AS open,
         CASE WHEN isnan(high) THEN 'NaN' ELSE CAST(high AS VARCHAR) END AS high,
         CASE WHEN isnan(low) THEN 'NaN' ELSE CAST(low AS VARCHAR) END AS low,
         CASE WHEN isnan(close) THEN 'NaN' ELSE CAST(close AS VARCHAR) END AS close,
         CASE WHEN isnan(volume) THEN 'NaN' ELSE CAST(volume AS VARCHAR) END AS volume
  FROM price_bars),
distinct_rows AS (SELECT DISTINCT * FROM canon),
per_key AS (SELECT ticker, date, count(*) AS versions FROM distinct_rows GROUP BY ticker, date),
gaps AS (
  SELECT ticker, count(*) FILTER (WHERE date_diff('day', prev, date) > 7) AS long_gaps
  FROM (SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM per_key) GROUP BY ticker),
base AS (
  SELECT ticker, count(*) AS rows,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_close,
         count(*) FILTER (WHERE close <= 0 OR high < low OR volume < 0) AS bad,
         min(date) AS first_date, max(date) AS last_date
  FROM price_bars GROUP BY ticker)
SELECT b.ticker, b.rows, b.rows - (SELECT count(*) FROM distinct_rows d WHERE d.ticker = b.ticker) AS repeated,
       (SELECT count(*) FROM per_key k WHERE k.ticker = b.ticker AND k.versions >= 2) AS restated,
       b.null_close, b.bad, b.ticker IN (SELECT ticker FROM instruments) AS known, b.first_date, b.last_date,
       g.long_gaps
FROM base b JOIN gaps g ON b.ticker = g.ticker
"""

LATEST_DISPLAY_PRICE_SQL = CLEAN_BARS + """
, p AS (SELECT symbol, arg_max(struct_pack(ts := ts, quote_id := quote_id, price := price), struct_pack(ts := ts, quote_id := quote_id)) AS p
        FROM quote_ticks GROUP BY symbol),
c AS (SELECT symbol, arg_max(close, date) AS close FROM clean GROUP BY symbol)
SELECT coalesce(p.symbol, c.symbol) AS symbol,
       round(CASE WHEN p.p.price > 0 THEN p.p.price ELSE c.close END, 2) AS live_price,
       CASE WHEN p.p.price > 0 THEN p.p.ts END AS live_time,
       CASE WHEN p.p.price > 0 THEN 'quote' ELSE 'close' END AS basis
FROM p FULL JOIN c ON p.symbol = c.symbol
"""


from barrelscope.functions.lexicon import DEFAULT_LEXICON as _LEX

# RE2 has no Unicode \s; this class lists the Unicode white space characters.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _duck_map(pairs: dict) -> str:
    keys = ", ".join("'" + k.replace("'", "''") + "'" for k in pairs)
    vals = ", ".join(repr(float(v)) for v in pairs.values())
    return f"map([{keys}], CAST([{vals}] AS DOUBLE[]))"


STORY_KEY = f"regexp_replace(lower(substring(headline, 1, 60)), '^{_WS}+|{_WS}+$', '', 'g')"

FIRST_ARRIVALS_SQL = f"""
WITH rows AS (
  SELECT topic, seq, coalesce(published_at, arrived_at) AS ts, CAST(coalesce(published_at, arrived_at) AS DATE) AS date,
         source, headline, url, description, {STORY_KEY} AS k
  FROM news_items WHERE headline IS NOT NULL AND length(headline) >= 16),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, k ORDER BY seq) AS rn FROM rows)
SELECT topic, seq, ts, date, source, headline, url, description FROM ranked WHERE rn = 1
"""

BUSIEST_SOURCES_SQL = f"""
WITH d AS ({FIRST_ARRIVALS_SQL}),
c AS (SELECT topic, source, count(*) AS headlines FROM d GROUP BY topic, source),
r AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY headlines DESC, source ASC) AS INTEGER) AS rank,
             source, headlines FROM c)
SELECT * FROM r WHERE rank <= 15
"""

_TOKENS = (f"list_transform(CASE WHEN regexp_replace(lower(headline), '^{_WS}+|{_WS}+$', '', 'g') = '' THEN []::VARCHAR[] "
           f"ELSE regexp_split_to_array(regexp_replace(lower(headline), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+') END, "
           r"lambda t: regexp_replace(t, '[^\p{L}\p{N}_-]', '', 'g'))")

LEXICON_COUNT_SCORE_SQL = f"""
WITH d AS ({FIRST_ARRIVALS_SQL}),
t AS (SELECT topic, seq, {_TOKENS} AS toks FROM d),
h AS (
  SELECT topic, seq, list_transform(toks, lambda x, i:
           CASE WHEN {_duck_map(_LEX.polarity())}[x] IS NULL THEN 0.0
                WHEN i > 1 AND {_duck_map({w: 1.0 for w in _LEX.negators})}[toks[i - 1]] IS NOT NULL
                  THEN -{_duck_map(_LEX.polarity())}[x]
                ELSE {_duck_map(_LEX.polarity())}[x] END) AS hits
  FROM t),
c AS (SELECT topic, seq, len(list_filter(hits, lambda v: v > 0)) AS p, len(list_filter(hits, lambda v: v < 0)) AS n FROM h)
SELECT topic, seq, CASE WHEN p + n > 0 THEN round((p - n) / (p + n), 3) ELSE 0.0 END AS dict_score FROM c
"""

LEXICON_RULE_SCORE_SQL = f"""
WITH d AS ({FIRST_ARRIVALS_SQL}),
t AS (SELECT topic, seq, {_TOKENS} AS toks FROM d),
v AS (
  SELECT topic, seq, list_filter(list_transform(toks, lambda x, i:
           {_duck_map(_LEX.weights())}[x] * coalesce(
             CASE WHEN i > 2 THEN {_duck_map(_LEX.modifiers())}[toks[i - 2]] END,
             CASE WHEN i > 1 THEN {_duck_map(_LEX.modifiers())}[toks[i - 1]] END, 1.0)),
         lambda w: w IS NOT NULL) AS vals
  FROM t),
s AS (SELECT topic, seq, CASE WHEN len(vals) > 0 THEN round(tanh(0.8 * list_reduce(vals, lambda a, b: a + b)), 3)
                              ELSE 0.0 END AS rule_score FROM v)
SELECT topic, seq, rule_score,
       CASE WHEN rule_score > 0.05 THEN 'bullish' WHEN rule_score < -0.05 THEN 'bearish' ELSE 'neutral' END AS label
FROM s
"""


# Macro values as-of each clean bar: latest load per (series, date), value parsed as a number
# after trimming, observations with a value only, then DuckDB's ASOF JOIN per series.
MACRO_VALUES_AS_OF_BARS_SQL = CLEAN_BARS + rf""",
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.series_id, o.obs_date, o.value, row_number() OVER (PARTITION BY o.series_id, o.obs_date
             ORDER BY o.loaded_at DESC NULLS LAST, o.value DESC NULLS LAST) AS rn
    FROM macro_observations o WHERE o.series_id IN (SELECT series_id FROM macro_series)) WHERE rn = 1),
parsed AS (
  SELECT l.series_id, m.frequency, l.obs_date,
         regexp_replace(l.value, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM latest l JOIN macro_series m ON l.series_id = m.series_id),
known AS (
  SELECT series_id, frequency, obs_date, CAST(t AS DOUBLE) AS value FROM parsed
  WHERE regexp_matches(t, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')),
bar_series AS (
  SELECT c.symbol, c.date, c.close, s.series_id FROM clean c CROSS JOIN (SELECT DISTINCT series_id FROM known) s)
SELECT b.symbol, b.date, b.close, k.series_id, k.frequency, k.obs_date, k.value,
       CAST(datediff('day', k.obs_date, b.date) AS INTEGER) AS age_days
FROM bar_series b ASOF JOIN known k ON b.series_id = k.series_id AND b.date >= k.obs_date
"""


INTRADAY_BARS_SQL = """
WITH prints AS (SELECT DISTINCT quote_id, symbol, ts, price, CASE WHEN size > 0 THEN size END AS size
  FROM quote_ticks WHERE price > 0 AND NOT isnan(price))
SELECT symbol, to_timestamp(600 * floor(epoch(ts) / 600)) AS bar_start, arg_min(price, (ts, quote_id)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (ts, quote_id)) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
  sum(price * size) / sum(size) AS vwap, count(*) AS trades
FROM prints GROUP BY ALL
"""

SOURCE_LEADS_SQL = r"""
WITH copies AS (
  SELECT topic, source, seq, arrived_at, regexp_replace(lower(substring(headline, 1, 60)), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS story
  FROM news_items WHERE length(headline) >= 16),
own AS (SELECT topic, story, source, min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at FROM copies GROUP BY ALL),
ranked AS (
  SELECT *, seq = min(seq) OVER w AS broke, count(*) OVER w AS sources,
    (epoch_us(arrived_at) - epoch_us(first_value(arrived_at) OVER (w ORDER BY seq))) / 60e6 AS delay
  FROM own WINDOW w AS (PARTITION BY topic, story))
SELECT topic, source, count(*) AS stories, count_if(broke) AS broken, count_if(sources = 1) AS exclusive,
  median(CASE WHEN NOT broke THEN delay END) AS median_delay_minutes
FROM ranked GROUP BY ALL
"""


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs whose result SQL states exactly."""
    return {
        "ingest_price_bars": INGESTED_BARS_SQL,
        "calendar_features": CALENDAR_PARTS_SQL,
        "price_returns": SERIES_RETURNS_SQL,
        "moving_averages": MOVING_AVERAGES_SQL,
        "volatility": ANNUALISED_VOLATILITY_SQL,
        "rsi": SIMPLE_RSI_SQL,
        "bollinger": BOLLINGER_BANDS_SQL,
        "drawdown_vs_ma": DRAWDOWN_AND_LONG_MEAN_SQL,
        "benchmark_spread": COMPANION_SPREAD_SQL,
        "align_series": ALIGNED_CLOSES_SQL,
        "stale_series": SERIES_AGE_SQL,
        "bar_quality_report": DELIVERY_DEFECTS_SQL,
        "latest_quote": LATEST_DISPLAY_PRICE_SQL,
        "dedupe_headlines": FIRST_ARRIVALS_SQL,
        "top_sources": BUSIEST_SOURCES_SQL,
        "dictionary_score": LEXICON_COUNT_SCORE_SQL,
        "rule_score": LEXICON_RULE_SCORE_SQL,
        "intraday_bars": INTRADAY_BARS_SQL,
        "source_lead_times": SOURCE_LEADS_SQL,
    }

"""DuckDB reference queries used by the tests to verify the output of the forex jobs."""

HOURLY_RATES = """
SELECT date_trunc('hour', tick_ts) AS hour_start,
       count(*) FILTER (pair_name = 'MRVZAR') AS mrvzar_ticks,
       count(*) FILTER (pair_name = 'WAKMRV') AS wakmrv_ticks,
       avg((bid_price + ask_price) * 0.5) FILTER (pair_name = 'MRVZAR') AS mrvzar_avg,
       avg((bid_price + ask_price) * 0.5) FILTER (pair_name = 'WAKMRV') AS wakmrv_avg,
       mrvzar_avg * wakmrv_avg AS zar_per_wak
FROM forex_raw WHERE pair_name IN ('MRVZAR', 'WAKMRV') GROUP BY 1
"""

_BARS_CTE = """
WITH bars AS (
    SELECT pair_name, timeframe, time_bucket(to_minutes(size), tick_ts) AS bar_time,
           first(price ORDER BY tick_ts, tick_id) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY tick_ts, tick_id) AS close_price,
           count(*) AS tick_count,
           count(*) FILTER (ingested_at < TIMESTAMP '2024-01-05 19:10:00') AS old_ticks
    FROM (SELECT *, CAST((bid_price + ask_price) * 0.5 AS DECIMAL(18,6)) AS price,
                 unnest(['M1', 'M30', 'H1']) AS timeframe, unnest([1, 30, 60]) AS size FROM forex_raw)
    GROUP BY ALL
)
"""
_SERIES_WINDOW_SPEC = "PARTITION BY pair_name, timeframe ORDER BY bar_time"
_WINDOW_CLAUSE = f"""
WINDOW so_far AS ({_SERIES_WINDOW_SPEC}), w8 AS ({_SERIES_WINDOW_SPEC} ROWS 7 PRECEDING), w21 AS ({_SERIES_WINDOW_SPEC} ROWS 20 PRECEDING)
"""

BARS = f"{_BARS_CTE} SELECT * EXCLUDE (old_ticks) FROM bars"

REFRESHED_BARS = f"""{_BARS_CTE}
SELECT * EXCLUDE (old_ticks), if(old_ticks > 0, 'updated', 'inserted') AS outcome
FROM bars WHERE tick_count > old_ticks
"""

INDICATORS = f"""{_BARS_CTE},
ranges AS (
    SELECT * EXCLUDE (tick_count, old_ticks), lag(open_price) OVER ({_SERIES_WINDOW_SPEC}) AS previous,
           greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous))
               AS true_range
    FROM bars
)
SELECT * EXCLUDE (previous, true_range),
       list_reduce(list(open_price::DOUBLE) OVER so_far, lambda e, x: e + (x - e) * 2 / 9) AS ema_8,
       list_reduce(list(open_price::DOUBLE) OVER so_far, lambda e, x: e + (x - e) * 2 / 22) AS ema_21,
       avg(true_range) OVER w8 AS atr_8, avg(true_range) OVER w21 AS atr_21
FROM ranges {_WINDOW_CLAUSE}
"""

_INDICATOR_INPUTS = {
    "ema": "open_price::DECIMAL(28,6)",
    "atr": "high_price::DECIMAL(28,6) - low_price",
}
_ROUNDED_MEANS = ", ".join(
    f"(round(sum(({input_expr}) * 1000000) OVER w{period} / count(*) OVER w{period})::BIGINT * 0.000001)::DECIMAL(18,6)"
    f" AS {indicator}_{period}"
    for indicator, input_expr in _INDICATOR_INPUTS.items()
    for period in (8, 21)
)
SIMPLE_INDICATORS = f"""{_BARS_CTE}
SELECT * EXCLUDE (tick_count, old_ticks), {_ROUNDED_MEANS} FROM bars {_WINDOW_CLAUSE}
ORDER BY pair_name, timeframe, bar_time
"""

CLOSE_RANGES = f"""{_BARS_CTE},
ranges AS (
    SELECT pair_name, timeframe, bar_time, lag(close_price) OVER ({_SERIES_WINDOW_SPEC}) AS prev_close,
           greatest(high_price - low_price, abs(high_price - prev_close), abs(low_price - prev_close))
               ::DECIMAL(18,6) AS true_range
    FROM bars
)
SELECT *, avg(true_range) OVER w8 AS atr_8, avg(true_range) OVER w21 AS atr_21 FROM ranges {_WINDOW_CLAUSE}
"""

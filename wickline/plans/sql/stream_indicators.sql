-- uses: message_candles
WITH judged AS (
    SELECT *, coalesce(ts <= max(ts) OVER (PARTITION BY symbol ORDER BY arrived_at, message_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       false) AS late
    FROM message_candles
)
SELECT message_id, symbol, ts, close, late,
       coalesce(close - lag(close) OVER series, 0) AS price_change,
       coalesce((close / nullif(lag(close) OVER series, 0) - 1) * 100, 0) AS price_change_pct,
       avg(close) OVER (series ROWS 4 PRECEDING) AS ma_5,
       avg(close) OVER (series ROWS 9 PRECEDING) AS ma_10,
       avg(close) OVER (series ROWS 19 PRECEDING) AS ma_20,
       coalesce(list_stddev_samp(list(close) OVER (series ROWS 4 PRECEDING)), 0) AS volatility,
       high - low AS hl_spread,
       abs(close - open) AS oc_spread,
       avg(volume) OVER (series ROWS 4 PRECEDING) AS volume_ma,
       coalesce((volume / nullif(lag(volume) OVER series, 0) - 1) * 100, 0) AS volume_change
FROM judged
WHERE NOT late
WINDOW series AS (PARTITION BY symbol ORDER BY ts)
UNION ALL BY NAME
SELECT message_id, symbol, ts, close, late FROM judged WHERE late

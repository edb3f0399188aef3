-- uses: usable_candles
SELECT seq, symbol, ts,
       printf('%.2f', close)::DOUBLE AS current_price,
       printf('%.2f', next_close)::DOUBLE AS next_price,
       printf('%.2f', change)::DOUBLE AS change_pct,
       CASE WHEN change > 1 THEN 'STRONG BUY' WHEN change > 0.3 THEN 'BUY'
            WHEN change < -1 THEN 'STRONG SELL' WHEN change < -0.3 THEN 'SELL'
            WHEN change IS NOT NULL THEN 'HOLD' END AS trading_signal
FROM (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS next_close,
             (next_close - close) / nullif(close, 0) * 100 AS change
      FROM usable_candles)
WHERE next_close IS NOT NULL

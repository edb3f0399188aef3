-- uses: resample_candles
SELECT bucket_start::DATE AS day,
       row_number() OVER (PARTITION BY bucket_start ORDER BY abs(change_pct) DESC, symbol)::INTEGER
           AS place,
       symbol, open, close, volume, change_pct
FROM (SELECT *, (close - open) / open * 100 AS change_pct
      FROM resample_candles
      WHERE interval_code = '1d' AND open > 0 AND close > 0)
QUALIFY place <= 10

-- uses: usable_candles
SELECT symbol, ts, seq, open, high, low, close, volume,
       count(*) OVER (PARTITION BY symbol, ts) AS n_versions
FROM usable_candles
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)

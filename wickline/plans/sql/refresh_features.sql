-- uses: technical_features
SELECT f.* EXCLUDE (open, high, low, volume),
       bool_or(c.loaded_at > (SELECT max(loaded_at) - INTERVAL 72 HOUR FROM candles))
           OVER (PARTITION BY f.symbol ORDER BY f.ts, f.seq ROWS 19 PRECEDING) AS refreshed
FROM technical_features f JOIN candles c ON c.seq = f.seq

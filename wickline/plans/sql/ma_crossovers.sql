-- uses: technical_features
SELECT seq, symbol, ts, CASE WHEN ma_5 > ma_20 THEN 'up' ELSE 'down' END AS direction,
       close, ma_5, ma_20
FROM technical_features
WHERE abs(ma_5 - ma_20) > 1e-9 * abs(ma_20)
QUALIFY (ma_5 > ma_20) <> lag(ma_5 > ma_20) OVER (PARTITION BY symbol ORDER BY ts, seq)

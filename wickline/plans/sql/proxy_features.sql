-- uses: usable_candles
SELECT seq, symbol, ts, open, high, low, volume,
       0::DOUBLE AS price_change, 0::DOUBLE AS price_change_pct,
       close AS ma_5, close AS ma_10, close AS ma_20, 0::DOUBLE AS volatility,
       high - low AS hl_spread, abs(close - open) AS oc_spread,
       volume AS volume_ma, 0::DOUBLE AS volume_change
FROM usable_candles

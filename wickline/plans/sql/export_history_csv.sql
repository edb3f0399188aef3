-- uses: usable_candles
SELECT symbol, ts, open, high, low, close, volume FROM usable_candles WHERE symbol <> ''

-- uses: ticks_to_candles
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, m.ts) AS ts,
       arg_min(open, m.ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, m.ts) AS close, sum(volume) AS volume, sum(n_trades)::BIGINT AS n_trades
FROM ticks_to_candles m
GROUP BY 1, 2

-- uses: usable_candles
SELECT symbol, count(*) AS num_messages, avg(close) AS avg_close, avg(volume) AS avg_volume,
       max(high) - min(low) AS price_range, sum(volume) AS total_volume,
       max(ts) AS latest_ts, last(close ORDER BY ts, seq) AS latest_close
FROM usable_candles
GROUP BY symbol

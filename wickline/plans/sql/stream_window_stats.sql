-- uses: message_candles
SELECT symbol, date_trunc('hour', ts) AS window_start,
       count(*) AS num_messages, avg(close) AS avg_close, avg(volume) AS avg_volume,
       max(high) - min(low) AS price_range, sum(volume) AS total_volume,
       last(close ORDER BY ts, message_id) AS latest_close
FROM message_candles
WHERE arrived_at BETWEEN ts AND ts + INTERVAL 2 HOUR
GROUP BY ALL

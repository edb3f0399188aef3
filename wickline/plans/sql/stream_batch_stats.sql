-- uses: message_candles
SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS batch_start, symbol,
       count(*) AS num_messages, avg(close) AS avg_close, avg(volume) AS avg_volume,
       max(high) - min(low) AS price_range, sum(volume) AS total_volume,
       max(ts) AS latest_ts, last(close ORDER BY ts, message_id) AS latest_close
FROM message_candles
GROUP BY ALL

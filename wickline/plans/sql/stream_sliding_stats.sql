-- uses: message_candles
SELECT symbol, window_start,
       count(*) AS num_messages, avg(close) AS avg_close, avg(volume) AS avg_volume,
       max(high) - min(low) AS price_range, sum(volume) AS total_volume
FROM (SELECT *, date_trunc('hour', ts) - to_hours(unnest(range(24))) AS window_start
      FROM message_candles)
GROUP BY ALL

-- uses: compact_history, interval_lengths
SELECT symbol, interval_code, time_bucket(span, ts) AS bucket_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, count(*) AS n_candles
FROM compact_history, interval_lengths
GROUP BY symbol, interval_code, bucket_start

-- uses: message_candles
SELECT * EXCLUDE (partition_no)
FROM message_candles
QUALIFY row_number() OVER (PARTITION BY symbol, ts, open, high, low, close, volume
                           ORDER BY arrived_at, message_id) = 1

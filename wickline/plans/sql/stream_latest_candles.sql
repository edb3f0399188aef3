-- uses: message_candles
SELECT symbol, message_id, ts, open, high, low, close, volume,
       count(*) OVER (PARTITION BY symbol) AS n_messages
FROM message_candles
QUALIFY row_number() OVER (PARTITION BY symbol
                           ORDER BY ts DESC, arrived_at DESC, message_id DESC) = 1

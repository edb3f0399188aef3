-- uses: read_result_documents, message_candles
SELECT file_id, d.symbol, written_at, predicted_price, message_id, ts AS actual_ts,
       close AS actual_close, abs(predicted_price - close) AS abs_error
FROM read_result_documents d
LEFT JOIN message_candles m
       ON m.symbol = d.symbol AND ts > written_at AND ts <= written_at + INTERVAL 1 HOUR
WHERE d.symbol IS NOT NULL AND written_at IS NOT NULL AND predicted_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY ts, arrived_at, message_id) = 1

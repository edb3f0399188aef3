-- uses: ingest_single_candles, ingest_candle_batches
WITH reports AS (
    SELECT request_id, status, errors FROM ingest_candle_batches
    UNION ALL
    SELECT request_id, status, if(status = 'invalid', [{'idx': 0, 'symbol': symbol}], NULL)
    FROM ingest_single_candles
)
SELECT request_id, unnest(errors, recursive := true), 'close_out_of_range' AS reason FROM reports
UNION ALL
SELECT request_id, NULL, NULL, status FROM reports WHERE status = 'schema_error'

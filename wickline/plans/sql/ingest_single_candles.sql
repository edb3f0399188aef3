-- uses: stream_ingest
SELECT request_id,
       CASE WHEN request_id IN (SELECT request_id FROM stream_ingest) THEN 'success'
            WHEN well_formed THEN 'invalid' ELSE 'schema_error' END AS status,
       symbol, timestamp_text
FROM api_requests r LEFT JOIN request_candles USING (request_id)
WHERE r.route = '/ohlcv/add'

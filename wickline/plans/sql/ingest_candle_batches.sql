-- uses: stream_ingest
WITH completed AS (
    SELECT l.request_id, count(c.idx) AS total_records, count(s.idx) AS successful,
           total_records - successful AS failed,
           list({'idx': c.idx, 'symbol': c.symbol} ORDER BY c.idx)
               FILTER (c.idx IS NOT NULL AND s.idx IS NULL) AS errors
    FROM request_lists l
    LEFT JOIN request_candles c ON c.request_id = l.request_id
    LEFT JOIN stream_ingest s ON s.request_id = c.request_id AND s.idx = c.idx
    WHERE l.elements IS NOT NULL
    GROUP BY l.request_id
    HAVING coalesce(bool_and(c.well_formed), true)
)
SELECT request_id, if(total_records IS NULL, 'schema_error', 'completed') AS status,
       total_records, successful, failed, errors
FROM api_requests LEFT JOIN completed USING (request_id)
WHERE route = '/ohlcv/batch'

-- uses: decode_klines
SELECT response_id, run_id, exchange_symbol,
       CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status <> 200 THEN 'http_error'
            WHEN klines IS NULL THEN 'bad_body' WHEN len(klines) = 0 THEN 'empty'
            WHEN bad > 0 THEN 'bad_kline' ELSE 'ok' END AS outcome,
       len(klines)::INTEGER AS n_klines,
       if(klines IS NULL, NULL, coalesce(bad, 0))::INTEGER AS n_bad, first_ts, last_ts
FROM reply_lists
LEFT JOIN (SELECT response_id, count(*) FILTER (NOT ok) AS bad,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM decode_klines GROUP BY response_id) USING (response_id)

-- uses: fetch_outcomes
SELECT exchange_symbol, interval_code, ts, open, high, low, close, volume, response_id, fetched_at
FROM kline_responses JOIN decode_klines USING (response_id)
WHERE response_id IN (SELECT response_id FROM fetch_outcomes WHERE outcome = 'ok')
QUALIFY row_number() OVER (PARTITION BY exchange_symbol, interval_code, ts
                           ORDER BY fetched_at DESC, response_id DESC, idx DESC) = 1

-- uses: check_fetch_specs, resolve_pairs, fetch_outcomes
WITH last_replies AS (
    SELECT * FROM fetch_outcomes
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, exchange_symbol)
)
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY pair_idx, k.idx) - 1)::INTEGER AS idx,
       pair_idx, symbol, ts, open, high, low, close, volume
FROM check_fetch_specs
JOIN resolve_pairs USING (run_id)
JOIN last_replies USING (run_id, exchange_symbol)
JOIN decode_klines k USING (response_id)
WHERE status = 'ok' AND outcome = 'ok'

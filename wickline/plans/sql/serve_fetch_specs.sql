-- uses: check_fetch_specs, resolve_pairs, resample_candles
SELECT s.run_id, pair_idx, bucket_start, symbol, s.interval_code, open, high, low, close, volume
FROM check_fetch_specs s
JOIN fetch_runs r ON r.run_id = s.run_id
JOIN resolve_pairs p ON p.run_id = s.run_id
JOIN interval_lengths l ON l.interval_code = s.interval_code
JOIN resample_candles c ON c.symbol = p.display_symbol AND c.interval_code = s.interval_code
WHERE s.status = 'ok' AND bucket_start + span <= r.started_at
QUALIFY row_number() OVER (PARTITION BY s.run_id, pair_idx ORDER BY bucket_start DESC)
        <= s.candle_limit

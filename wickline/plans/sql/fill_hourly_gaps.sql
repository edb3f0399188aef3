-- uses: resample_candles
WITH hours AS (
    SELECT *, date_diff('hour', bucket_start,
                        lead(bucket_start) OVER (PARTITION BY symbol ORDER BY bucket_start)) AS gap
    FROM resample_candles
    WHERE interval_code = '1h'
)
SELECT symbol, bucket_start AS ts, open, high, low, close, volume, false AS filled FROM hours
UNION ALL
SELECT symbol, bucket_start + to_hours(unnest(range(1, gap))), close, close, close, close, 0, true
FROM hours
WHERE gap BETWEEN 2 AND 25

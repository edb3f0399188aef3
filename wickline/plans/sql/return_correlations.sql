-- uses: resample_candles
WITH hours AS (
    SELECT symbol, bucket_start, close
    FROM resample_candles
    WHERE interval_code = '1h' AND close > 0
), gains AS (
    SELECT h.symbol, h.bucket_start, h.close / p.close - 1 AS gain
    FROM hours h
    JOIN hours p ON p.symbol = h.symbol AND p.bucket_start = h.bucket_start - INTERVAL 1 HOUR
)
SELECT s.symbol, b.symbol AS benchmark_symbol, count(*) AS n_hours,
       CASE WHEN min(s.gain) < max(s.gain) AND min(b.gain) < max(b.gain)
            THEN corr(s.gain, b.gain) END AS correlation,
       CASE WHEN min(b.gain) < max(b.gain) THEN regr_slope(s.gain, b.gain) END AS beta
FROM gains s JOIN gains b ON b.bucket_start = s.bucket_start AND b.symbol <> s.symbol
WHERE b.symbol IN (SELECT display_symbol FROM pair_catalog)
GROUP BY s.symbol, b.symbol
HAVING count(*) >= 24

-- uses: usable_candles
WITH stored AS (
    SELECT symbol, ts::DATE AS day, count(*) AS n_rows,
           count(*) - count(DISTINCT ts) AS n_repeats,
           count(*) FILTER (loaded_at > ts + INTERVAL 24 HOUR) AS n_late
    FROM candles
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), instants AS (
    SELECT symbol, ts, count(*) AS n, count(*) FILTER (volume = 0) AS n_zero,
           count(DISTINCT (open, high, low, close, volume)) AS n_variants
    FROM usable_candles
    GROUP BY ALL
), usable AS (
    SELECT symbol, ts::DATE AS day, sum(n) AS n, sum(n_zero) AS n_zero,
           count(*) FILTER (n_variants > 1) AS n_conflicts
    FROM instants
    GROUP BY ALL
)
SELECT symbol, day, n_rows, (n_rows - coalesce(n, 0))::BIGINT AS n_unusable, n_repeats, n_late,
       coalesce(n_zero, 0)::BIGINT AS n_zero_volume, coalesce(n_conflicts, 0) AS n_conflicts
FROM stored LEFT JOIN usable USING (symbol, day)

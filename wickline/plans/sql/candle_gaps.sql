-- uses: usable_candles
WITH steps AS (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS after_ts, ts AS before_ts,
           epoch_us(before_ts) - epoch_us(after_ts) AS distance
    FROM (SELECT DISTINCT symbol, ts FROM usable_candles)
), usual AS (
    SELECT symbol, distance AS step_us
    FROM steps
    WHERE distance IS NOT NULL
    GROUP BY symbol, distance
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, distance) = 1
)
SELECT symbol, after_ts, before_ts, step_us, distance // step_us - 1 AS n_missing,
       ceil(n_missing / 1000)::BIGINT AS n_fetches
FROM steps JOIN usual USING (symbol)
WHERE distance >= 2 * step_us

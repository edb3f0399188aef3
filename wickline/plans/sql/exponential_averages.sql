-- uses: usable_candles
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS n FROM usable_candles
), smoothed AS (
    SELECT n, seq, symbol, ts, close, close AS ema_5, close AS ema_10, close AS ema_20
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT c.n, c.seq, c.symbol, c.ts, c.close,
           2 / 6 * c.close + (1 - 2 / 6) * ema_5,
           2 / 11 * c.close + (1 - 2 / 11) * ema_10,
           2 / 21 * c.close + (1 - 2 / 21) * ema_20
    FROM smoothed p JOIN numbered c ON c.symbol = p.symbol AND c.n = p.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed

-- uses: compact_history, message_candles
WITH incoming AS (
    SELECT * FROM message_candles
    WHERE close BETWEEN low AND high
    QUALIFY row_number() OVER (PARTITION BY symbol, ts
                               ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT symbol, ts, coalesce(m.open, h.open) AS open, coalesce(m.high, h.high) AS high,
       coalesce(m.low, h.low) AS low, coalesce(m.close, h.close) AS close,
       coalesce(m.volume, h.volume) AS volume,
       CASE WHEN m.message_id IS NULL THEN 'kept' WHEN h.seq IS NULL THEN 'inserted'
            WHEN [m.open, m.high, m.low, m.close, m.volume]
                 = [h.open, h.high, h.low, h.close, h.volume] THEN 'unchanged'
            ELSE 'updated' END AS action
FROM compact_history h FULL JOIN incoming m USING (symbol, ts)

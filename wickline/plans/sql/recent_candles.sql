-- uses: compact_history
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INTEGER AS recency,
       ts, open, high, low, close, volume
FROM compact_history
QUALIFY recency <= 10

-- uses: technical_features
SELECT seq, symbol, ts, close, * EXCLUDE (seq, symbol, ts, close),
       lead(close) OVER series AS label,
       CASE WHEN row_number() OVER series <= (count(*) OVER (PARTITION BY symbol) - 1) * 4 // 5
            THEN 'train' ELSE 'test' END AS split
FROM technical_features
WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)
QUALIFY label IS NOT NULL

-- uses: message_candles
WITH marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY symbol ORDER BY arrived_at)
                           + INTERVAL 2 HOUR AS begins
    FROM message_candles
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY symbol ORDER BY arrived_at) AS session_no
    FROM marked
)
SELECT symbol, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM numbered
GROUP BY symbol, session_no

-- uses: read_result_documents
WITH quotes AS (
    SELECT symbol, current_price AS price,
           row_number() OVER (PARTITION BY symbol ORDER BY written_at, file_id) AS n,
           CASE WHEN trading_signal IN ('BUY', 'STRONG BUY') THEN true
                WHEN trading_signal IN ('SELL', 'STRONG SELL') THEN false END AS buys
    FROM read_result_documents
    WHERE symbol IS NOT NULL AND written_at IS NOT NULL AND isfinite(price) AND price > 0
), held AS (
    SELECT *, coalesce(lag(buys IGNORE NULLS) OVER series, false) AS was_in,
           price / lag(price) OVER series AS ratio
    FROM quotes
    WINDOW series AS (PARTITION BY symbol ORDER BY n)
), valued AS (
    SELECT *, product(if(was_in, ratio, 1)) OVER (PARTITION BY symbol ORDER BY n) AS equity
    FROM held
)
SELECT symbol, count(*) AS n_forecasts, count(*) FILTER (buys AND NOT was_in) AS n_entries,
       arg_max(equity, n) AS final_equity, arg_max(price, n) / arg_min(price, n) AS hold_equity,
       min(equity / peak) AS worst_ratio
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY n) AS peak FROM valued)
GROUP BY symbol

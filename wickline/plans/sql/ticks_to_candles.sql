-- uses: distinct_trades
SELECT symbol, date_trunc('minute', traded_at) AS ts,
       first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close,
       sum(price * quantity) AS volume, count(*) AS n_trades
FROM distinct_trades
GROUP BY ALL

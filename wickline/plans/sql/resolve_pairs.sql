WITH asked AS (
    SELECT run_id, (generate_subscripts(typed, 1) - 1)::INTEGER AS pair_idx,
           upper(unnest(typed)) AS ticker
    FROM (SELECT run_id, CASE WHEN len(tickers) > 0 THEN tickers ELSE ['BTC'] END AS typed
          FROM fetch_runs)
)
SELECT run_id, pair_idx, a.ticker, c.ticker IS NOT NULL AS listed,
       coalesce(c.exchange_symbol, a.ticker) AS exchange_symbol,
       coalesce(c.display_symbol, replace(a.ticker, 'USDT', '/USDT')) AS display_symbol
FROM asked a LEFT JOIN pair_catalog c ON c.ticker = a.ticker
WHERE a.ticker IS NOT NULL

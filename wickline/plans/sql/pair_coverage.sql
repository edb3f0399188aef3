-- uses: resolve_pairs, usable_candles
SELECT ticker, coin_name, display_symbol,
       (SELECT count(DISTINCT run_id) FROM resolve_pairs p
        WHERE p.exchange_symbol = c.exchange_symbol) AS n_runs,
       count(seq) AS n_candles, min(ts) AS first_ts, max(ts) AS last_ts
FROM pair_catalog c LEFT JOIN usable_candles ON symbol = display_symbol
GROUP BY ticker, coin_name, display_symbol, exchange_symbol

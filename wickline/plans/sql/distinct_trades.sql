SELECT DISTINCT trade_id, symbol, traded_at, price, quantity
FROM ticks
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL
  AND isfinite(price) AND isfinite(quantity) AND price > 0 AND quantity > 0

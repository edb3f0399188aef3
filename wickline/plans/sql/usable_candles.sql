SELECT *
FROM candles
WHERE symbol IS NOT NULL AND ts IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
  AND close BETWEEN low AND high

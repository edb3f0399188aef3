-- uses: usable_candles
SELECT seq, symbol, ts, close, list_sort(earlier)[3] AS median_close
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY ts, seq
                                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier
      FROM usable_candles)
WHERE len(earlier) = 5 AND abs(close - median_close) > 0.25 * abs(median_close)

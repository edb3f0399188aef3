-- uses: request_candles
SELECT * EXCLUDE (route, well_formed)
FROM request_candles
WHERE route IN ('/ohlcv/add', '/ohlcv/batch')
QUALIFY bool_and(well_formed) OVER (PARTITION BY request_id)
        AND close BETWEEN low AND high AND NOT (isnan(low) OR isnan(close) OR isnan(high))

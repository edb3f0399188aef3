SELECT seq, symbol, ts,
       CASE WHEN symbol IS NULL OR ts IS NULL OR open + high + low + close + volume IS NULL
                 THEN 'missing_field'
            WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                      AND isfinite(volume)) THEN 'not_finite'
            WHEN close NOT BETWEEN low AND high THEN 'close_out_of_range'
            WHEN least(open, high, low, close) < 0.00001::DOUBLE
                 OR greatest(open, high, low, close) > 1000000 THEN 'price_out_of_bounds'
            WHEN volume < 0 THEN 'negative_volume'
            ELSE 'ok' END AS verdict
FROM candles

-- uses: read_result_documents, compact_history
SELECT file_id, d.symbol, written_at, current_price, predicted_price, trading_signal,
       ts AS actual_ts, close AS actual_close, abs(predicted_price - close) AS abs_error,
       (close - current_price) / nullif(current_price, 0) * 100 AS actual_change_pct,
       CASE WHEN actual_change_pct > 1 THEN 'STRONG BUY' WHEN actual_change_pct > 0.3 THEN 'BUY'
            WHEN actual_change_pct < -1 THEN 'STRONG SELL' WHEN actual_change_pct < -0.3 THEN 'SELL'
            WHEN actual_change_pct IS NOT NULL THEN 'HOLD' END AS actual_signal
FROM read_result_documents d
ASOF LEFT JOIN compact_history c ON c.symbol = d.symbol AND d.written_at < c.ts
WHERE d.symbol IS NOT NULL AND written_at IS NOT NULL
  AND current_price IS NOT NULL AND predicted_price IS NOT NULL

-- uses: ingest_candle_batches, replace_run_results
SELECT request_id, total_records, successful, failed, batch_results
FROM ingest_candle_batches
LEFT JOIN (SELECT request_id,
                  list({'batch_id': batch_id, 'symbol': symbol, 'predicted_price': predicted_price,
                        'trading_signal': trading_signal} ORDER BY file_name, file_id)
                      AS batch_results
           FROM replace_run_results
           GROUP BY request_id) USING (request_id)
WHERE status = 'completed'

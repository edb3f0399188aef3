-- uses: read_result_documents
SELECT file_id, f.request_id, f.attempt, file_name,
       batch_id, symbol, predicted_price, trading_signal
FROM (SELECT * FROM result_files QUALIFY attempt = max(attempt) OVER (PARTITION BY request_id)) f
JOIN read_result_documents USING (file_id)

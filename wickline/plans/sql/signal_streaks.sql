-- uses: read_result_documents
WITH marked AS (
    SELECT *, lag(trading_signal) OVER (PARTITION BY symbol ORDER BY written_at, file_id) AS earlier
    FROM read_result_documents
    WHERE symbol IS NOT NULL AND written_at IS NOT NULL AND trading_signal IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (trading_signal IS DISTINCT FROM earlier)
                  OVER (PARTITION BY symbol ORDER BY written_at, file_id) AS streak_no
    FROM marked
)
SELECT symbol, streak_no, trading_signal,
       first(earlier ORDER BY written_at, file_id) AS previous_signal,
       min(written_at) AS started_at, max(written_at) AS ended_at, count(*) AS n_forecasts
FROM numbered
GROUP BY symbol, streak_no, trading_signal

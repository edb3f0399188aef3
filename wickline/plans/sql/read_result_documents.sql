SELECT file_id, request_id, attempt, doc ->> 'batch_id' AS batch_id,
       CASE WHEN NOT regexp_full_match(time_text,
                     '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?')
                 THEN NULL
            WHEN regexp_matches(time_text, '[-+]\d\d:\d\d$')
                 THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            ELSE try_cast(time_text AS TIMESTAMP) END AS written_at,
       try_cast(doc ->> '$.batch_statistics.num_messages' AS BIGINT) AS num_messages,
       try_cast(doc ->> '$.batch_statistics.avg_close' AS DOUBLE) AS avg_close,
       try_cast(doc ->> '$.batch_statistics.avg_volume' AS DOUBLE) AS avg_volume,
       try_cast(doc ->> '$.batch_statistics.price_range' AS DOUBLE) AS price_range,
       try_cast(doc ->> '$.batch_statistics.total_volume' AS DOUBLE) AS total_volume,
       doc ->> '$.prediction.symbol' AS symbol,
       try_cast(doc ->> '$.prediction.current_price' AS DOUBLE) AS current_price,
       try_cast(doc ->> '$.prediction.predicted_price' AS DOUBLE) AS predicted_price,
       try_cast(doc ->> '$.prediction.expected_change_pct' AS DOUBLE) AS expected_change_pct,
       doc ->> '$.prediction.trading_signal' AS trading_signal
FROM (SELECT *, try_cast(file_text AS JSON) AS doc, doc ->> 'timestamp' AS time_text
      FROM result_files)
WHERE starts_with(file_name, 'batch_') AND ends_with(file_name, '.json')
  AND json_type(doc) = 'OBJECT'

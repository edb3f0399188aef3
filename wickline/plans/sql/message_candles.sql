WITH fields AS (
    SELECT *, doc ->> 'timestamp' AS time_text,
           [CASE WHEN json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(field::VARCHAR AS DOUBLE) END
            FOR field IN json_extract(doc, ['open', 'high', 'low', 'close', 'volume'])] AS n
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM topic_messages)
    WHERE json_type(doc, 'symbol') = 'VARCHAR'
)
SELECT message_id, partition_no, arrived_at, doc ->> 'symbol' AS symbol,
       CASE WHEN NOT regexp_full_match(time_text,
                     '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d:\d\d)?')
                 THEN NULL
            WHEN regexp_matches(time_text, '[-+]\d\d:\d\d$')
                 THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            ELSE try_cast(time_text AS TIMESTAMP) END AS ts,
       n[1] AS open, n[2] AS high, n[3] AS low, n[4] AS close, n[5] AS volume
FROM fields
WHERE ts IS NOT NULL AND len([x FOR x IN n IF isfinite(x)]) = 5

-- uses: reply_lists
WITH slots AS (
    SELECT *,
           CASE WHEN json_type(kline, '$[0]') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(kline ->> '$[0]' AS BIGINT) END AS millis,
           [CASE WHEN regexp_full_match(slot, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                 THEN try_cast(slot AS DOUBLE) END
            FOR slot IN json_extract_string(kline, ['$[1]', '$[2]', '$[3]', '$[4]', '$[7]'])] AS n
    FROM (SELECT response_id, exchange_symbol, unnest(klines) AS kline,
                 (generate_subscripts(klines, 1) - 1)::INTEGER AS idx
          FROM reply_lists)
)
SELECT response_id, idx, replace(exchange_symbol, 'USDT', '/USDT') AS symbol, ok,
       epoch_ms(if(ok, millis, NULL)) AS ts,
       if(ok, n[1], NULL) AS open, if(ok, n[2], NULL) AS high, if(ok, n[3], NULL) AS low,
       if(ok, n[4], NULL) AS close, if(ok, n[5], NULL) AS volume
FROM (SELECT *, coalesce(millis BETWEEN 0 AND 253402300799999
                         AND len([x FOR x IN n IF isfinite(x)]) = 5, false) AS ok
      FROM slots)

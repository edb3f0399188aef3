-- uses: request_lists
WITH fields AS (
    SELECT *,
           [CASE WHEN regexp_full_match(field,
                          '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|NaN|[-+]?Infinity')
                 THEN try_cast(field AS DOUBLE) END
            FOR field IN json_extract_string(item, ['open', 'high', 'low', 'close', 'volume'])] AS n
    FROM (SELECT request_id, route, unnest(elements) AS item,
                 (generate_subscripts(elements, 1) - 1)::INTEGER AS idx
          FROM request_lists)
)
SELECT request_id, idx, route, ok AS well_formed,
       if(ok, item ->> 'timestamp', NULL) AS timestamp_text,
       if(ok, item ->> 'symbol', NULL) AS symbol,
       if(ok, n[1], NULL) AS open, if(ok, n[2], NULL) AS high, if(ok, n[3], NULL) AS low,
       if(ok, n[4], NULL) AS close, if(ok, n[5], NULL) AS volume
FROM (SELECT *, coalesce(json_type(item, 'timestamp') = 'VARCHAR'
                         AND json_type(item, 'symbol') = 'VARCHAR'
                         AND list_count(n) = 5, false) AS ok
      FROM fields)

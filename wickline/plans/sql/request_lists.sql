SELECT request_id, route,
       CASE WHEN route IN ('/ohlcv/add', '/predict/single') AND json_type(doc) = 'OBJECT'
                 THEN [doc]
            WHEN route = '/ohlcv/batch' AND json_type(doc, '$.data') = 'ARRAY'
                 THEN json_extract(doc, '$.data[*]')
            WHEN route = '/predict' AND json_type(doc, '$.ohlcv_data') = 'ARRAY'
                 THEN json_extract(doc, '$.ohlcv_data[*]') END AS elements
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM api_requests)

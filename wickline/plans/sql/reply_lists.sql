SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
               THEN json_extract(try_cast(body AS JSON), '$[*]') END AS klines
FROM kline_responses

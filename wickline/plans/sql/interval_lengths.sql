SELECT *
FROM (VALUES ('1m', INTERVAL 1 MINUTE), ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE),
             ('30m', INTERVAL 30 MINUTE), ('1h', INTERVAL 1 HOUR), ('4h', INTERVAL 4 HOUR),
             ('1d', INTERVAL 1 DAY), ('1w', INTERVAL 7 DAY), ('1M', INTERVAL 1 MONTH)
     ) AS lengths(interval_code, span)

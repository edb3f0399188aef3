-- uses: interval_lengths
SELECT *, CASE WHEN interval_code NOT IN (SELECT interval_code FROM interval_lengths)
                    THEN 'bad_interval'
               WHEN candle_limit NOT BETWEEN 1 AND 1000 THEN 'bad_limit'
               ELSE 'ok' END AS status
FROM (SELECT run_id, coalesce(interval_code, '1h') AS interval_code,
             coalesce(candle_limit, 10) AS candle_limit
      FROM fetch_runs)

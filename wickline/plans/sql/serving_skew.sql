-- uses: technical_features, proxy_features
WITH rolling AS (
    UNPIVOT technical_features ON COLUMNS(* EXCLUDE (seq, symbol, ts, close))
    INTO NAME feature VALUE rolled
), alone AS (
    UNPIVOT proxy_features ON COLUMNS(* EXCLUDE (seq, symbol, ts)) INTO NAME feature VALUE proxy
)
SELECT feature, count(*) AS n_rows, avg(abs(rolled)) AS mean_abs_value,
       avg(abs(rolled - proxy)) AS mean_abs_diff, max(abs(rolled - proxy)) AS max_abs_diff
FROM rolling JOIN alone USING (seq, feature)
GROUP BY feature

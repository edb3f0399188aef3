-- uses: forecast_outcomes
WITH settled AS (
    SELECT (predicted_price - current_price) / current_price * 100 AS expected, actual_change_pct
    FROM forecast_outcomes
    WHERE actual_change_pct IS NOT NULL
)
SELECT points::INTEGER AS threshold_bp,
       count(*) FILTER (expected > 0) AS n_buy, count(*) FILTER (expected < 0) AS n_sell,
       count(*) FILTER (sign(expected) = sign(actual_change_pct)) AS n_right,
       n_right / nullif(n_buy + n_sell, 0) AS hit_rate
FROM range(10, 201, 10) AS thresholds(points) LEFT JOIN settled ON abs(expected) > points / 100
GROUP BY points

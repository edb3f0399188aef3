-- uses: forecast_outcomes
SELECT trading_signal, actual_signal, count(*) AS n_forecasts,
       count(*) / sum(count(*)) OVER (PARTITION BY trading_signal) AS share,
       avg(abs_error) AS mae, avg(abs(current_price - actual_close)) AS naive_mae
FROM forecast_outcomes
WHERE trading_signal IS NOT NULL AND actual_signal IS NOT NULL
GROUP BY trading_signal, actual_signal

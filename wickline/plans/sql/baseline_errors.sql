-- uses: training_set
WITH errors AS (
    SELECT *, CASE WHEN abs(guess - label) > 1e-12 * abs(label) THEN abs(guess - label) ELSE 0 END
                  AS miss
    FROM (UNPIVOT training_set ON close, ma_5, ma_10, ma_20 INTO NAME baseline VALUE guess)
)
SELECT symbol, split, baseline, count(*) AS n_rows, avg(miss) AS mae,
       CASE WHEN min(label) = max(label) THEN (max(miss) = 0)::DOUBLE
            ELSE 1 - sum(miss * miss) / (var_pop(label) * count(*)) END AS r2
FROM errors
GROUP BY symbol, split, baseline

-- uses: training_values
WITH scales AS (
    SELECT feature, avg(amount) AS mean,
           CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS deviation
    FROM training_values
    WHERE split = 'train'
    GROUP BY feature
)
PIVOT (SELECT seq, split, feature, (amount - mean) / deviation AS scaled
       FROM training_values JOIN scales USING (feature))
ON feature IN ('open', 'high', 'low', 'volume', 'price_change', 'price_change_pct', 'ma_5',
               'ma_10', 'ma_20', 'volatility', 'hl_spread', 'oc_spread', 'volume_ma',
               'volume_change')
USING first(scaled)
GROUP BY seq, split

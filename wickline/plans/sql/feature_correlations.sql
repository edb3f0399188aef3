-- uses: training_values
WITH titles AS (
    SELECT unnest(['open', 'high', 'low', 'volume', 'price_change', 'price_change_pct', 'ma_5',
                   'ma_10', 'ma_20', 'volatility', 'hl_spread', 'oc_spread', 'volume_ma',
                   'volume_change', 'label']) AS title
), measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
           CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
                THEN corr(a.amount, b.amount) END AS correlation
    FROM training_values a JOIN training_values b ON a.seq = b.seq AND a.feature < b.feature
    WHERE a.split = 'train'
    GROUP BY a.feature, b.feature
)
SELECT column_a, column_b, coalesce(n, 0) AS n_rows, correlation
FROM (SELECT a.title AS column_a, b.title AS column_b
      FROM titles a JOIN titles b ON a.title < b.title)
LEFT JOIN measured USING (column_a, column_b)

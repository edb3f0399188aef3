-- uses: training_set
UNPIVOT (SELECT * EXCLUDE (symbol, ts, close) FROM training_set)
ON COLUMNS(* EXCLUDE (seq, split)) INTO NAME feature VALUE amount

WITH lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line
    FROM (SELECT file_id,
                 regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
          FROM history_files)
), records AS (
    SELECT file_id, line_no,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines
), bound AS (
    SELECT r.file_id, r.line_no,
           r.cells[list_position(h.cells, 'symbol')] AS symbol,
           r.cells[list_position(h.cells, 'timestamp')] AS time_text,
           [CASE WHEN regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                 THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [r.cells[list_position(h.cells, field)]
                         FOR field IN ['open', 'high', 'low', 'close', 'volume']]] AS n
    FROM records r JOIN records h ON h.file_id = r.file_id AND h.line_no = 1
    WHERE r.line_no > 1 AND len(r.cells) = len(h.cells)
)
SELECT file_id, line_no, nullif(symbol, '') AS symbol,
       CASE WHEN NOT regexp_full_match(time_text,
                     '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?')
                 THEN NULL
            WHEN regexp_matches(time_text, '[-+]\d\d:\d\d$')
                 THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            ELSE try_cast(time_text AS TIMESTAMP) END AS ts,
       n[1] AS open, n[2] AS high, n[3] AS low, n[4] AS close, n[5] AS volume
FROM bound
WHERE len([x FOR x IN n IF isfinite(x)]) = 5

-- Closest pairs per raw point file.
WITH p AS (SELECT file_name, x, y, count(*) AS n FROM (SELECT file_name, line_no, x, y FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS x, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS y FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM xy_lines) s) t WHERE x IS NOT NULL AND y IS NOT NULL) z GROUP BY ALL),
dup AS (SELECT file_name, x AS x1, y AS y1, x AS x2, y AS y2, 0.0 AS d2 FROM p WHERE n >= 2),
dg AS (SELECT DISTINCT file_name, 1 AS has FROM dup),
d AS (SELECT a.file_name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
      FROM p a JOIN p b ON a.file_name = b.file_name AND (a.x < b.x OR (a.x = b.x AND a.y < b.y))),
nd AS (SELECT d.* FROM d LEFT JOIN dg USING (file_name) WHERE dg.has IS NULL),
allp AS (SELECT * FROM dup UNION ALL SELECT * FROM nd),
m AS (SELECT *, min(d2) OVER (PARTITION BY file_name) AS low, row_number() OVER (PARTITION BY file_name ORDER BY d2, x1, y1, x2, y2) AS rk FROM allp)
SELECT file_name, x1, y1, x2, y2, sqrt(d2) AS distance FROM m WHERE d2 = low

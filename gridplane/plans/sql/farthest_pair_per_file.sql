-- Farthest pair per raw point file.
WITH h AS (WITH pts AS (SELECT DISTINCT file_name, x, y FROM (SELECT file_name, line_no, x, y FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS x, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS y FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM xy_lines) s) t WHERE x IS NOT NULL AND y IS NOT NULL) z),
c AS (SELECT file_name, s, x, min(s * y) AS v FROM pts, (VALUES (1), (-1)) t(s) GROUP BY ALL)
SELECT DISTINCT p.file_name, p.x, p.s * p.v + 0.0 AS y FROM c p JOIN c q ON p.file_name = q.file_name AND p.s = q.s
GROUP BY p.file_name, p.s, p.x, p.v
HAVING coalesce(max(CASE WHEN q.x < p.x THEN (p.v - q.v) / (p.x - q.x) END)
              < min(CASE WHEN q.x > p.x THEN (q.v - p.v) / (q.x - p.x) END), true)),
d AS (SELECT a.file_name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
      FROM h a JOIN h b ON a.file_name = b.file_name AND (a.x < b.x OR (a.x = b.x AND a.y < b.y))),
m AS (SELECT *, max(d2) OVER (PARTITION BY file_name) AS top, row_number() OVER (PARTITION BY file_name ORDER BY d2 DESC, x1, y1, x2, y2) AS rk FROM d)
SELECT file_name, x1, y1, x2, y2, sqrt(d2) AS distance FROM m WHERE rk = 1

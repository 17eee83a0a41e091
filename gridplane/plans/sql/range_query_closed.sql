-- Sightings inside the first range file's window, boundary included.
SELECT s.pt_id, s.x, s.y FROM (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) s, (SELECT * FROM (SELECT file_name, arg_min(line_no, line_no) AS line_no, arg_min(xmin, line_no) AS xmin, arg_min(ymin, line_no) AS ymin, arg_min(xmax, line_no) AS xmax, arg_min(ymax, line_no) AS ymax FROM (SELECT file_name, line_no, least(c1, c3) AS xmin, least(c2, c4) AS ymin, greatest(c1, c3) AS xmax, greatest(c2, c4) AS ymax FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c1, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c2, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c3, CASE WHEN regexp_full_match(regexp_replace(p[4], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c4 FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM range_lines) s) t WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL) r GROUP BY file_name) w ORDER BY file_name LIMIT 1) w WHERE s.x BETWEEN w.xmin AND w.xmax AND s.y BETWEEN w.ymin AND w.ymax

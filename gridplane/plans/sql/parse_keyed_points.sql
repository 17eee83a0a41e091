-- Accepted id,x,y lines as keyed points.
SELECT file_name, line_no, id, x, y FROM (SELECT file_name, line_no, id, x, y FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) END AS id, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS x, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS y FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM ixy_lines) s) t WHERE id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL) q

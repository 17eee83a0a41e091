-- Lines, accepted and rejected per raw file.
SELECT 'xy_lines' AS source, a.file_name, a.lines, coalesce(b.ok, 0) AS accepted, a.lines - coalesce(b.ok, 0) AS rejected FROM (SELECT file_name, count(*) AS lines FROM xy_lines GROUP BY file_name) a LEFT JOIN (SELECT file_name, count(*) AS ok FROM (SELECT file_name, line_no, x, y FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS x, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS y FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM xy_lines) s) t WHERE x IS NOT NULL AND y IS NOT NULL) g GROUP BY file_name) b USING (file_name)
UNION ALL
SELECT 'ixy_lines' AS source, a.file_name, a.lines, coalesce(b.ok, 0) AS accepted, a.lines - coalesce(b.ok, 0) AS rejected FROM (SELECT file_name, count(*) AS lines FROM ixy_lines GROUP BY file_name) a LEFT JOIN (SELECT file_name, count(*) AS ok FROM (SELECT file_name, line_no, id, x, y FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) END AS id, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS x, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS y FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM ixy_lines) s) t WHERE id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL) g GROUP BY file_name) b USING (file_name)
UNION ALL
SELECT 'rect_lines' AS source, a.file_name, a.lines, coalesce(b.ok, 0) AS accepted, a.lines - coalesce(b.ok, 0) AS rejected FROM (SELECT file_name, count(*) AS lines FROM rect_lines GROUP BY file_name) a LEFT JOIN (SELECT file_name, count(*) AS ok FROM (SELECT file_name, line_no, least(c1, c3) AS xmin, least(c2, c4) AS ymin, greatest(c1, c3) AS xmax, greatest(c2, c4) AS ymax FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c1, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c2, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c3, CASE WHEN regexp_full_match(regexp_replace(p[4], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c4 FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM rect_lines) s) t WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL) g GROUP BY file_name) b USING (file_name)
UNION ALL
SELECT 'irect_lines' AS source, a.file_name, a.lines, coalesce(b.ok, 0) AS accepted, a.lines - coalesce(b.ok, 0) AS rejected FROM (SELECT file_name, count(*) AS lines FROM irect_lines GROUP BY file_name) a LEFT JOIN (SELECT file_name, count(*) AS ok FROM (SELECT file_name, line_no, id, least(c1, c3) AS xmin, least(c2, c4) AS ymin, greatest(c1, c3) AS xmax, greatest(c2, c4) AS ymax FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) END AS id, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c1, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c2, CASE WHEN regexp_full_match(regexp_replace(p[4], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c3, CASE WHEN regexp_full_match(regexp_replace(p[5], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c4 FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM irect_lines) s) t WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND id IS NOT NULL) g GROUP BY file_name) b USING (file_name)
UNION ALL
SELECT 'window_lines' AS source, a.file_name, a.lines, coalesce(b.ok, 0) AS accepted, a.lines - coalesce(b.ok, 0) AS rejected FROM (SELECT file_name, count(*) AS lines FROM window_lines GROUP BY file_name) a LEFT JOIN (SELECT file_name, count(*) AS ok FROM (SELECT file_name, line_no, window_id, least(c1, c3) AS xmin, least(c2, c4) AS ymin, greatest(c1, c3) AS xmax, greatest(c2, c4) AS ymax FROM (SELECT file_name, line_no, regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS window_id, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c1, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c2, CASE WHEN regexp_full_match(regexp_replace(p[4], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c3, CASE WHEN regexp_full_match(regexp_replace(p[5], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c4 FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM window_lines) s) t WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND window_id IS NOT NULL AND window_id <> '') g GROUP BY file_name) b USING (file_name)
UNION ALL
SELECT 'range_lines' AS source, a.file_name, a.lines, coalesce(b.ok, 0) AS accepted, a.lines - coalesce(b.ok, 0) AS rejected FROM (SELECT file_name, count(*) AS lines FROM range_lines GROUP BY file_name) a LEFT JOIN (SELECT file_name, count(*) AS ok FROM (SELECT file_name, line_no, least(c1, c3) AS xmin, least(c2, c4) AS ymin, greatest(c1, c3) AS xmax, greatest(c2, c4) AS ymax FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c1, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c2, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c3, CASE WHEN regexp_full_match(regexp_replace(p[4], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c4 FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM range_lines) s) t WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL) g GROUP BY file_name) b USING (file_name)

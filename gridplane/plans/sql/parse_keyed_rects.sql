-- Accepted keyed rectangle lines, normalized.
SELECT * FROM (SELECT file_name, line_no, id, least(c1, c3) AS xmin, least(c2, c4) AS ymin, greatest(c1, c3) AS xmax, greatest(c2, c4) AS ymax FROM (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST(regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) END AS id, CASE WHEN regexp_full_match(regexp_replace(p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c1, CASE WHEN regexp_full_match(regexp_replace(p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c2, CASE WHEN regexp_full_match(regexp_replace(p[4], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c3, CASE WHEN regexp_full_match(regexp_replace(p[5], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS DOUBLE) + 0.0 END AS c4 FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM irect_lines) s) t WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND id IS NOT NULL) q

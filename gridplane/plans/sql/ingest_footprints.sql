-- Distinct normalized valid footprints with a zero-area flag.
SELECT DISTINCT rect_id, xmin, ymin, xmax, ymax, layer, recorded_at, (xmin = xmax OR ymin = ymax) AS zero_area FROM (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) f

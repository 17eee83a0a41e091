-- Distinct normalized valid search boxes.
SELECT DISTINCT window_id, xmin, ymin, xmax, ymax, requested_at FROM (SELECT window_id, requested_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) b

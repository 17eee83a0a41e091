-- Distinct boxes that no footprint meets.
SELECT * FROM (SELECT DISTINCT window_id, xmin, ymin, xmax, ymax FROM (SELECT window_id, requested_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))) b WHERE NOT EXISTS (SELECT 1 FROM (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) f WHERE f.xmin <= b.xmax AND b.xmin <= f.xmax AND f.ymin <= b.ymax AND b.ymin <= f.ymax)

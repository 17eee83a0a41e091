-- Ascending ids of footprints meeting each distinct box.
SELECT b.window_id, b.xmin, b.ymin, b.xmax, b.ymax, coalesce(list_sort(list(p.rect_id) FILTER (WHERE p.rect_id IS NOT NULL)), []) AS object_ids FROM (SELECT DISTINCT window_id, xmin, ymin, xmax, ymax FROM (SELECT window_id, requested_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))) b LEFT JOIN (SELECT b.window_id, b.xmin, b.ymin, b.xmax, b.ymax, f.rect_id FROM (SELECT DISTINCT window_id, xmin, ymin, xmax, ymax FROM (SELECT window_id, requested_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))) b JOIN (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) f ON f.xmin <= b.xmax AND b.xmin <= f.xmax AND f.ymin <= b.ymax AND b.ymin <= f.ymax) p USING (window_id, xmin, ymin, xmax, ymax) GROUP BY ALL

-- Ascending ids of sightings inside each distinct box.
SELECT b.window_id, b.xmin, b.ymin, b.xmax, b.ymax, coalesce(list_sort(list(p.pt_id) FILTER (WHERE p.pt_id IS NOT NULL)), []) AS object_ids FROM (SELECT DISTINCT window_id, xmin, ymin, xmax, ymax FROM (SELECT window_id, requested_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))) b LEFT JOIN (SELECT b.window_id, b.xmin, b.ymin, b.xmax, b.ymax, s.pt_id FROM (SELECT DISTINCT window_id, xmin, ymin, xmax, ymax FROM (SELECT window_id, requested_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))) b JOIN (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) s ON s.x BETWEEN b.xmin AND b.xmax AND s.y BETWEEN b.ymin AND b.ymax) p USING (window_id, xmin, ymin, xmax, ymax) GROUP BY ALL

-- Sightings rows and ids inside each distinct footprint.
SELECT f.rect_id, f.xmin, f.ymin, f.xmax, f.ymax, count(s.pt_id) AS n_rows, count(DISTINCT s.pt_id) AS n_ids FROM (SELECT DISTINCT rect_id, xmin, ymin, xmax, ymax FROM (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))) f LEFT JOIN (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) s ON s.x BETWEEN f.xmin AND f.xmax AND s.y BETWEEN f.ymin AND f.ymax GROUP BY ALL

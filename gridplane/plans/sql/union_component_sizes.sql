-- Member count and bounding box of each footprint polygon.
WITH lab AS (WITH RECURSIVE r AS (SELECT DISTINCT rect_id AS id, xmin, ymin, xmax, ymax FROM (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) z WHERE xmin < xmax AND ymin < ymax),
e AS (SELECT DISTINCT 0 AS g, a.id AS src, b.id AS dst FROM r a JOIN r b ON a.id <> b.id
        AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
      WHERE (a.xmin < b.xmax AND b.xmin < a.xmax) OR (a.ymin < b.ymax AND b.ymin < a.ymax)),
n AS (SELECT DISTINCT 0 AS g, id FROM r),
reach(g, id, root) AS (SELECT g, id, id FROM n UNION SELECT e.g, e.dst, reach.root FROM reach JOIN e ON e.g = reach.g AND e.src = reach.id)
SELECT id AS rect_id, min(root) AS polygon_id FROM reach GROUP BY g, id),
g AS (SELECT DISTINCT rect_id, xmin, ymin, xmax, ymax FROM (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) f WHERE xmin < xmax AND ymin < ymax)
SELECT polygon_id, count(DISTINCT rect_id) AS n_rects, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax FROM g JOIN lab USING (rect_id) GROUP BY polygon_id

-- Outline vertices of the union of all valid footprints.
WITH r AS (SELECT DISTINCT xmin, ymin, xmax, ymax FROM (SELECT rect_id, layer, recorded_at, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin, greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) z WHERE xmin < xmax AND ymin < ymax),
v AS (SELECT xmin AS x, ymin, ymax FROM r UNION SELECT xmax, ymin, ymax FROM r),
h AS (SELECT ymin AS y, xmin, xmax FROM r UNION SELECT ymax, xmin, xmax FROM r),
c AS (SELECT DISTINCT v.x, h.y FROM v JOIN h ON v.x BETWEEN h.xmin AND h.xmax AND h.y BETWEEN v.ymin AND v.ymax),
q AS (SELECT c.x, c.y, bool_or(c.x < r.xmax AND c.y < r.ymax) AS ne, bool_or(c.x > r.xmin AND c.y < r.ymax) AS nw,
             bool_or(c.x < r.xmax AND c.y > r.ymin) AS se, bool_or(c.x > r.xmin AND c.y > r.ymin) AS sw
      FROM c JOIN r ON c.x BETWEEN r.xmin AND r.xmax AND c.y BETWEEN r.ymin AND r.ymax GROUP BY ALL)
SELECT x, y, (ne = sw OR nw = se) AS is_corner FROM q WHERE NOT (ne AND nw AND se AND sw)

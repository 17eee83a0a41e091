-- Convex hull vertices per layer.
WITH pts AS (SELECT DISTINCT layer, x, y FROM (SELECT * FROM (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) s WHERE layer IS NOT NULL) z),
c AS (SELECT layer, s, x, min(s * y) AS v FROM pts, (VALUES (1), (-1)) t(s) GROUP BY ALL)
SELECT DISTINCT p.layer, p.x, p.s * p.v + 0.0 AS y FROM c p JOIN c q ON p.layer = q.layer AND p.s = q.s
GROUP BY p.layer, p.s, p.x, p.v
HAVING coalesce(max(CASE WHEN q.x < p.x THEN (p.v - q.v) / (p.x - q.x) END)
              < min(CASE WHEN q.x > p.x THEN (q.v - p.v) / (q.x - p.x) END), true)

-- Every pair of positions at the greatest distance.
WITH h AS (WITH pts AS (SELECT DISTINCT x, y FROM (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) z),
c AS (SELECT s, x, min(s * y) AS v FROM pts, (VALUES (1), (-1)) t(s) GROUP BY ALL)
SELECT DISTINCT p.x, p.s * p.v + 0.0 AS y FROM c p JOIN c q ON p.s = q.s
GROUP BY p.s, p.x, p.v
HAVING coalesce(max(CASE WHEN q.x < p.x THEN (p.v - q.v) / (p.x - q.x) END)
              < min(CASE WHEN q.x > p.x THEN (q.v - p.v) / (q.x - p.x) END), true)),
d AS (SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
      FROM h a JOIN h b ON (a.x < b.x OR (a.x = b.x AND a.y < b.y))),
m AS (SELECT *, max(d2) OVER () AS top, row_number() OVER ( ORDER BY d2 DESC, x1, y1, x2, y2) AS rk FROM d)
SELECT x1, y1, x2, y2, sqrt(d2) AS distance FROM m WHERE d2 = top

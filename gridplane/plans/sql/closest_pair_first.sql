-- The least closest pair of valid sightings.
WITH p AS (SELECT x, y, count(*) AS n FROM (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) z GROUP BY ALL),
dup AS (SELECT x AS x1, y AS y1, x AS x2, y AS y2, 0.0 AS d2 FROM p WHERE n >= 2),
dg AS (SELECT DISTINCT 1 AS has FROM dup),
d AS (SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
      FROM p a JOIN p b ON (a.x < b.x OR (a.x = b.x AND a.y < b.y))),
nd AS (SELECT d.* FROM d LEFT JOIN dg ON true WHERE dg.has IS NULL),
allp AS (SELECT * FROM dup UNION ALL SELECT * FROM nd),
m AS (SELECT *, min(d2) OVER () AS low, row_number() OVER ( ORDER BY d2, x1, y1, x2, y2) AS rk FROM allp)
SELECT x1, y1, x2, y2, sqrt(d2) AS distance FROM m WHERE rk = 1

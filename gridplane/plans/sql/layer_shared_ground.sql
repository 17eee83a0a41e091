-- Area that two layers both cover, on the grid of the edges of their common pieces.
WITH rects AS (
  SELECT DISTINCT layer, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM footprints WHERE layer IS NOT NULL AND isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
), pieces AS (
  SELECT a.layer AS layer_a, b.layer AS layer_b,
    greatest(a.xmin, b.xmin) AS xmin, greatest(a.ymin, b.ymin) AS ymin, least(a.xmax, b.xmax) AS xmax, least(a.ymax, b.ymax) AS ymax
  FROM rects a JOIN rects b ON a.layer < b.layer
    AND a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
  WHERE a.xmin < a.xmax AND b.xmin < b.xmax AND a.ymin < a.ymax AND b.ymin < b.ymax
), xs AS (
  SELECT layer_a, layer_b, x AS x0, lead(x) OVER (PARTITION BY layer_a, layer_b ORDER BY x) AS x1
  FROM (SELECT layer_a, layer_b, xmin AS x FROM pieces UNION SELECT layer_a, layer_b, xmax FROM pieces)
), ys AS (
  SELECT layer_a, layer_b, y AS y0, lead(y) OVER (PARTITION BY layer_a, layer_b ORDER BY y) AS y1
  FROM (SELECT layer_a, layer_b, ymin AS y FROM pieces UNION SELECT layer_a, layer_b, ymax FROM pieces)
), covered AS (
  SELECT DISTINCT layer_a, layer_b, x0, x1, y0, y1
  FROM pieces JOIN xs USING (layer_a, layer_b) JOIN ys USING (layer_a, layer_b)
  WHERE x0 >= xmin AND x1 <= xmax AND y0 >= ymin AND y1 <= ymax
)
SELECT layer_a, layer_b, sum((x1 - x0) * (y1 - y0)) AS shared_area FROM covered GROUP BY ALL

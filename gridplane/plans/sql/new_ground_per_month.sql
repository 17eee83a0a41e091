-- First month of every cell between neighboring edges, summed per month.
WITH rects AS (
  SELECT DISTINCT date_trunc('month', recorded_at AT TIME ZONE 'UTC')::date AS month,
    least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
), xs AS (
  SELECT x AS x0, lead(x) OVER (ORDER BY x) AS x1 FROM (SELECT xmin AS x FROM rects UNION SELECT xmax FROM rects)
), ys AS (
  SELECT y AS y0, lead(y) OVER (ORDER BY y) AS y1 FROM (SELECT ymin AS y FROM rects UNION SELECT ymax FROM rects)
), columns_ AS (
  SELECT month, x0, x1, ymin, ymax FROM rects JOIN xs ON x0 >= xmin AND x0 < xmax
), first AS (
  SELECT min(month) AS month, (x1 - x0) * (y1 - y0) AS area
  FROM columns_ JOIN ys ON y0 >= ymin AND y0 < ymax GROUP BY x0, x1, y0, y1
), areas AS (
  SELECT month, sum(area) AS area FROM (SELECT * FROM first UNION ALL SELECT DISTINCT month, 0.0 FROM rects) GROUP BY month
)
SELECT month, area AS new_area, sum(area) OVER (ORDER BY month) AS covered_area FROM areas

-- Per layer: sightings, those outside every footprint, footprints, those without a sighting.
WITH seen AS (
  SELECT x, y, layer FROM sightings WHERE isfinite(x) AND isfinite(y)
), rects AS (
  SELECT layer, least(x1, x2) AS xmin, least(y1, y2) AS ymin, greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM footprints WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
), s AS (
  SELECT layer, count(*) AS n_sightings,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM rects r WHERE x BETWEEN r.xmin AND r.xmax AND y BETWEEN r.ymin AND r.ymax)) AS n_outside
  FROM seen GROUP BY layer
), f AS (
  SELECT layer, count(*) AS n_footprints,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM seen p WHERE p.x BETWEEN xmin AND xmax AND p.y BETWEEN ymin AND ymax)) AS n_empty
  FROM rects GROUP BY layer
)
SELECT coalesce(s.layer, f.layer) AS layer, coalesce(n_sightings, 0), coalesce(n_outside, 0), coalesce(n_footprints, 0), coalesce(n_empty, 0)
FROM s FULL JOIN f ON s.layer IS NOT DISTINCT FROM f.layer

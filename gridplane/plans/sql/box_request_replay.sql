-- What each request could find when it was made, and what came since.
WITH boxes AS (
  SELECT DISTINCT window_id, least(x1, x2) + 0.0 AS xmin, least(y1, y2) + 0.0 AS ymin,
    greatest(x1, x2) + 0.0 AS xmax, greatest(y1, y2) + 0.0 AS ymax, requested_at
  FROM search_boxes WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
), seen AS (
  SELECT x, y, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)
)
SELECT window_id, xmin, ymin, xmax, ymax, requested_at,
  count(*) FILTER (ingested_at <= requested_at) AS n_then,
  count(*) FILTER (ingested_at > requested_at) AS n_since,
  max(observed_at) FILTER (ingested_at <= requested_at) AS newest_then
FROM boxes LEFT JOIN seen ON x > xmin AND x < xmax AND y > ymin AND y < ymax
GROUP BY ALL

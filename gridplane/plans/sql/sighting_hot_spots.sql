-- Squares of side 64 with the Getis-Ord score of their neighborhood.
WITH squares AS (
  SELECT 64 * floor(x / 64) + 0.0 AS xmin, 64 * floor(y / 64) + 0.0 AS ymin, count(*) AS n_rows
  FROM sightings WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
), whole AS (
  SELECT count(*) AS n, avg(n_rows) AS m, stddev_pop(n_rows) AS s FROM squares
), near AS (
  SELECT a.xmin, a.ymin, a.n_rows, sum(b.n_rows) AS n_near, count(*) AS k
  FROM squares a JOIN squares b ON abs(a.xmin - b.xmin) <= 64 AND abs(a.ymin - b.ymin) <= 64
  GROUP BY ALL
)
SELECT xmin, ymin, n_rows, n_near,
  CASE WHEN n > 1 AND s > 0 AND n > k THEN (n_near - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) END AS score
FROM near, whole

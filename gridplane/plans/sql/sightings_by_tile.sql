-- Per row the largest aligned square with at most 1000 rows, each square once.
WITH seen AS (
  SELECT row_number() OVER () AS row, x, y FROM sightings WHERE isfinite(x) AND isfinite(y)
), squares AS (
  SELECT row, side, side * floor(x / side) + 0.0 AS xmin, side * floor(y / side) + 0.0 AS ymin
  FROM seen, (SELECT 1 << unnest(range(21)) AS side)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY side, xmin, ymin) AS n_rows FROM squares
), tiles AS (
  SELECT * FROM sized WHERE n_rows <= 1000 OR side = 1
  QUALIFY row_number() OVER (PARTITION BY row ORDER BY side DESC) = 1
)
SELECT DISTINCT side, xmin, ymin, n_rows FROM tiles

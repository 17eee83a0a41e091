-- Distinct valid positions with row and id counts.
SELECT x, y, count(*) AS n_rows, count(DISTINCT pt_id) AS n_ids FROM (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) s GROUP BY x, y ORDER BY x, y

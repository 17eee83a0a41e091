-- Distinct sightings rows with finite coordinates.
SELECT DISTINCT * FROM (SELECT pt_id, x + 0.0 AS x, y + 0.0 AS y, layer, source, observed_at, ingested_at FROM sightings WHERE isfinite(x) AND isfinite(y)) s

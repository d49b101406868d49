WITH candidates AS (
    SELECT DISTINCT id, names.primary AS name, confidence, 10 AS zoom, $point
    FROM places
    WHERE names.primary <> '' AND $credible
)
SELECT $tile_x AS tile_x, $tile_y AS tile_y,
    row_number() OVER (PARTITION BY tile_x, tile_y ORDER BY confidence DESC, id)::INT AS position,
    id, name, confidence
FROM candidates
WHERE abs(lon) <= 180 AND abs(lat) <= 90
QUALIFY position <= 5

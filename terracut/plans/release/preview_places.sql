SELECT id, names.primary AS name, categories.primary AS category, confidence, $wkt AS wkt_geom
FROM places
ORDER BY id
LIMIT 100

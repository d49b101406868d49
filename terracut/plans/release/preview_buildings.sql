SELECT id, height, num_floors, class, $wkt AS wkt_geom
FROM buildings
ORDER BY id
LIMIT 100

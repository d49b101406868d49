SELECT theme, id, $wkt AS wkt_geom FROM $features

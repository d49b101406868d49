SELECT theme, id, octet_length(geometry)::INT AS geometry_bytes
FROM $features
ORDER BY geometry_bytes DESC NULLS LAST, theme, id

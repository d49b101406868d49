SELECT theme, id, octet_length(geometry)::INT AS geometry_bytes, names.primary AS name, height, admin_level
FROM $features
WHERE $in_region

SELECT id, 'admins' AS theme, 'administrative_boundary' AS type, admin_level, maritime,
    octet_length(geometry)::INT AS geometry_bytes
FROM boundaries
WHERE $in_region

SELECT 'admins' AS theme, 'administrative_boundary' AS type, id, admin_level FROM boundaries

SELECT id, admin_level, maritime
FROM boundaries
ORDER BY id
LIMIT 100

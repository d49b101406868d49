WITH RECURSIVE walk AS (
    SELECT area_id, area_id AS ancestor_id, [area_id] AS visited FROM admin_areas
    UNION ALL
    SELECT walk.area_id, parent_id, list_append(visited, parent_id)
    FROM walk JOIN admin_areas ON admin_areas.area_id = ancestor_id
    WHERE NOT list_contains(visited, parent_id)
)
SELECT walk.area_id, ancestor_id, (len(visited) - 1)::INT AS depth,
    admin_level AS ancestor_level, area_name AS ancestor_name
FROM walk JOIN admin_areas ON admin_areas.area_id = ancestor_id

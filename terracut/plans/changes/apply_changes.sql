WITH latest AS (
    SELECT * FROM $counting_changes
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT place_id AS id, place_name AS name, category, confidence, hex(geometry) AS geometry_hex, change_id
FROM latest
WHERE change_type <> 'removed'
UNION
SELECT id, names.primary, categories.primary, confidence, hex(geometry), NULL
FROM places
WHERE id NOT IN (SELECT place_id FROM latest)

WITH spelled AS (
    SELECT id, names.primary AS name, categories.primary AS category,
        list_transform(
            list_prepend(names.primary, map_values(names.common)),
            lambda text: coalesce(list_contains(
                regexp_extract_all(lower(strip_accents(text)), '[\p{L}\p{Nd}]+'), 'cafe'), false)) AS hits
    FROM (SELECT DISTINCT ON (id) * FROM places WHERE $in_region)
)
SELECT id, name, category, hits[1] AS in_primary FROM spelled WHERE list_contains(hits, true)

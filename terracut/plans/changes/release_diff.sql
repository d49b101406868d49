SELECT id, CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    change_type = 'changed' AND old.geometry IS DISTINCT FROM new.geometry AS geometry_changed,
    change_type = 'changed' AND old.names.primary IS DISTINCT FROM new.names.primary AS name_changed,
    change_type = 'changed' AND old.categories.primary IS DISTINCT FROM new.categories.primary AS category_changed,
    change_type = 'changed' AND old.confidence IS DISTINCT FROM new.confidence AS confidence_changed
FROM (SELECT DISTINCT ON (id) * FROM places_prior) AS old
FULL JOIN (SELECT DISTINCT ON (id) * FROM places) AS new USING (id)
WHERE change_type <> 'changed' OR geometry_changed OR name_changed OR category_changed OR confidence_changed

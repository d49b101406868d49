WITH old AS (SELECT DISTINCT ON (id) * FROM places_prior WHERE $in_region),
new AS (SELECT DISTINCT ON (id) * FROM places WHERE $in_region)
SELECT id, new.names.primary AS name, new.categories.primary AS category, new.confidence,
    if(old.id IS NOT NULL
        AND old.geometry IS NOT DISTINCT FROM new.geometry
        AND old.names.primary IS NOT DISTINCT FROM new.names.primary
        AND old.categories.primary IS NOT DISTINCT FROM new.categories.primary
        AND old.confidence IS NOT DISTINCT FROM new.confidence,
        TIMESTAMPTZ '2024-12-11 00:00:00+00', TIMESTAMPTZ '2025-01-22 00:00:00+00') AS ingested_at
FROM new LEFT JOIN old USING (id)

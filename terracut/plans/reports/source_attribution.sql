WITH named AS (
    SELECT 'places' AS theme, id, update_time,
        list_distinct(list_transform(sources, lambda source: source.provider)) AS providers
    FROM (SELECT DISTINCT ON (id) * FROM places)
    UNION ALL
    SELECT DISTINCT 'buildings', id, update_time, [provider] FROM buildings
)
SELECT theme, provider, count(*) AS feature_count,
    count(*) FILTER (WHERE coalesce(len(providers), 0) < 2) AS sole_count,
    min(update_time) AS oldest_update, max(update_time) AS newest_update
FROM (SELECT *, unnest(if(len(providers) > 0, providers, [NULL])) AS provider FROM named)
GROUP BY theme, provider

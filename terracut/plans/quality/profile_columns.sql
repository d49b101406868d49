WITH cells AS (
    SELECT 'places' AS table_name, 'id' AS column_name, id AS text, NULL::DOUBLE AS number FROM places
    UNION ALL SELECT 'places', 'names.primary', names.primary, NULL FROM places
    UNION ALL SELECT 'places', 'categories.primary', categories.primary, NULL FROM places
    UNION ALL SELECT 'places', 'confidence', NULL, if(isnan(confidence), NULL, confidence) FROM places
    UNION ALL SELECT 'buildings', 'id', id, NULL FROM buildings
    UNION ALL SELECT 'buildings', 'height', NULL, if(isnan(height), NULL, height) FROM buildings
    UNION ALL SELECT 'buildings', 'num_floors', NULL, num_floors FROM buildings
    UNION ALL SELECT 'buildings', 'class', class, NULL FROM buildings
), wanted AS (
    SELECT 'places' AS table_name, unnest(['id', 'names.primary', 'categories.primary', 'confidence']) AS column_name
    UNION ALL SELECT 'buildings', unnest(['id', 'height', 'num_floors', 'class'])
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(text) - count(number) AS missing_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value
FROM wanted LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name

WITH hits AS (
    SELECT region_id, theme, count(*) AS row_count, sum(octet_length(geometry)) AS geometry_bytes
    FROM extract_regions JOIN $features
        ON bbox.ymin < max_lat::FLOAT AND bbox.ymax > min_lat::FLOAT
    WHERE (bbox.xmin < max_lon::FLOAT)::INT + (bbox.xmax > min_lon::FLOAT)::INT >= if(min_lon > max_lon, 1, 2)
        AND min_lat <= max_lat
        AND NOT (isnan(min_lon) OR isnan(min_lat) OR isnan(max_lon) OR isnan(max_lat))
        AND $no_nan
    GROUP BY region_id, theme
)
SELECT region_id, theme, coalesce(row_count, 0) AS row_count, coalesce(geometry_bytes, 0)::BIGINT AS geometry_bytes
FROM (SELECT region_id, unnest(['places', 'buildings', 'admins']) AS theme FROM extract_regions)
LEFT JOIN hits USING (region_id, theme)

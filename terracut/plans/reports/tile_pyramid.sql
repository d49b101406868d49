SELECT zoom::INT AS zoom, $tile_x AS tile_x, $tile_y AS tile_y,
    count(*) FILTER (WHERE theme = 'places') AS place_count,
    count(*) FILTER (WHERE theme = 'buildings') AS building_count
FROM (
    SELECT DISTINCT theme, id, $centre, unnest(range(15)) AS zoom
    FROM $features
    WHERE theme <> 'admins' AND $has_centre
)
GROUP BY ALL

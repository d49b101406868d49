SELECT if($has_centre, $tile_x, -1) AS tile_x, if($has_centre, $tile_y, -1) AS tile_y, count(*) AS row_count,
    min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
FROM (SELECT bbox, 5 AS zoom, $centre FROM buildings WHERE $in_region)
GROUP BY tile_x, tile_y

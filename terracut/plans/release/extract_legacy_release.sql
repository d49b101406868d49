SELECT id, bbox.minx::FLOAT AS xmin, bbox.miny::FLOAT AS ymin, bbox.maxx::FLOAT AS xmax, bbox.maxy::FLOAT AS ymax,
    height, try_cast(num_floors AS INT) AS num_floors, class,
    CASE WHEN regexp_full_match(update_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_cast(update_time AS TIMESTAMPTZ) END AS update_time
FROM buildings_legacy
WHERE bbox.minx < -52.6 AND bbox.maxx > -141 AND bbox.miny < 83.1 AND bbox.maxy > 41.7
    AND NOT (isnan(bbox.minx) OR isnan(bbox.miny) OR isnan(bbox.maxx) OR isnan(bbox.maxy))

WITH boxes AS (
    SELECT *, (east - west) * (north - south) AS area
    FROM (
        SELECT true AS is_old, id, bbox.minx AS west, bbox.miny AS south, bbox.maxx AS east, bbox.maxy AS north
        FROM buildings_legacy
        UNION SELECT false, id, bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax FROM buildings
    )
    WHERE -180 <= west AND west < east AND east <= 180 AND -90 <= south AND south < north AND north <= 90
        AND NOT (isnan(west) OR isnan(south) OR isnan(east) OR isnan(north))
), pairs AS (
    SELECT old.id AS legacy_id, new.id AS building_id,
        (least(old.east, new.east) - greatest(old.west, new.west))
            * (least(old.north, new.north) - greatest(old.south, new.south)) AS shared,
        shared / (old.area + new.area - shared) AS overlap
    FROM boxes AS old JOIN boxes AS new
        ON old.west < new.east AND new.west < old.east AND old.south < new.north AND new.south < old.north
    WHERE old.is_old AND NOT new.is_old
)
SELECT legacy_id, building_id, overlap
FROM (SELECT DISTINCT id AS legacy_id FROM buildings_legacy)
LEFT JOIN (SELECT * FROM pairs WHERE overlap >= 0.5) USING (legacy_id)
QUALIFY row_number() OVER (PARTITION BY legacy_id ORDER BY overlap DESC, building_id) = 1

SELECT theme,
    CASE WHEN coalesce(isnan(xmin) OR isnan(ymin) OR isnan(xmax) OR isnan(ymax), true) THEN 'no_box'
        WHEN xmin > east OR xmax < west OR ymin > north OR ymax < south THEN 'outside'
        WHEN xmin = east OR xmax = west OR ymin = north OR ymax = south THEN 'touching'
        WHEN xmin >= west AND xmax <= east AND ymin >= south AND ymax <= north THEN 'inside'
        ELSE 'straddling' END AS relation,
    count(*) AS row_count
FROM (
    SELECT theme, bbox.*, (-141)::FLOAT AS west, 41.7::FLOAT AS south, (-52.6)::FLOAT AS east, 83.1::FLOAT AS north
    FROM $features
)
GROUP BY theme, relation

SELECT floor(lon)::INT AS cell_x, floor(lat)::INT AS cell_y,
    count(*) FILTER (WHERE is_prior) AS prior_count, count(*) FILTER (WHERE NOT is_prior) AS current_count,
    (current_count - prior_count) / nullif(prior_count, 0) AS growth
FROM (
    SELECT true AS is_prior, id, $centre FROM places_prior WHERE $has_centre
    UNION SELECT false, id, $centre FROM places WHERE $has_centre
)
GROUP BY cell_x, cell_y

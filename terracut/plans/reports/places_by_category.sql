SELECT categories.primary AS category, count(*) AS place_count, count(*) / sum(count(*)) OVER () AS share,
    avg(confidence) FILTER (WHERE $credible) AS mean_confidence
FROM (SELECT DISTINCT ON (id) * FROM places WHERE $in_region)
GROUP BY category

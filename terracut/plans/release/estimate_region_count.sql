SELECT theme, count(id) FILTER (WHERE $in_region) AS estimate
FROM $datasets LEFT JOIN $features USING (theme)
GROUP BY theme

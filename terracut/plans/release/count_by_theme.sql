SELECT theme, count(id) AS row_count, row_number() OVER (ORDER BY count(id) DESC, theme)::INT AS position
FROM $datasets LEFT JOIN $features USING (theme)
GROUP BY theme
ORDER BY position

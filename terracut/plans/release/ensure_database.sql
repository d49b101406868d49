SELECT theme, count(id) AS row_count
FROM $datasets LEFT JOIN $features USING (theme)
GROUP BY theme

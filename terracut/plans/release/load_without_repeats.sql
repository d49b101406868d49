SELECT theme, id, count(*) AS copies, max(octet_length(geometry))::INT AS geometry_bytes
FROM $features
GROUP BY theme, id

SELECT name_key, count(*) AS place_count
FROM (SELECT DISTINCT id, $name_key AS name_key FROM places)
WHERE name_key <> ''
GROUP BY name_key
QUALIFY 200 * place_count >= sum(place_count) OVER ()

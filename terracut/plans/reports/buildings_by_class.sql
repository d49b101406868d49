SELECT class, count(*) AS building_count, count(measured) AS measured_count, avg(measured) AS mean_height,
    median(measured) AS median_height, max(measured) AS max_height,
    avg(num_floors) FILTER (WHERE num_floors BETWEEN 1 AND 200) AS mean_floors
FROM (SELECT DISTINCT id, class, num_floors, if($plausible, height, NULL) AS measured FROM buildings WHERE $in_region)
GROUP BY class

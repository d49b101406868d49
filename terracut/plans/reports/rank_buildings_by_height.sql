SELECT id, class, height, row_number() OVER (ORDER BY height DESC, id) AS position,
    rank() OVER (PARTITION BY class ORDER BY height DESC) AS class_rank
FROM (SELECT DISTINCT id, class, height FROM buildings WHERE $plausible)
ORDER BY position

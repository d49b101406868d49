WITH stated AS (
    SELECT DISTINCT id, class, height FROM buildings WHERE height IS NOT NULL
), medians AS (
    SELECT class, list(height ORDER BY height)[(count(*) + 1) // 2] AS median_height
    FROM stated
    WHERE $plausible
    GROUP BY class
)
SELECT stated.*, median_height,
    CASE WHEN NOT $plausible THEN 'impossible'
        WHEN height > 4 * median_height THEN 'high'
        WHEN height < median_height / 4 THEN 'low' END AS reason
FROM stated LEFT JOIN medians ON stated.class IS NOT DISTINCT FROM medians.class
WHERE reason IS NOT NULL

SELECT change_id, place_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY place_id ORDER BY changed_at, change_id) AS valid_to,
    place_name, category, confidence
FROM $counting_changes
QUALIFY change_type <> 'removed' AND valid_to IS DISTINCT FROM valid_from

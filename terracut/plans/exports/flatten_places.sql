SELECT id, names.primary AS name, coalesce(names.common['fr'], names.primary) AS local_name,
    categories.primary AS category, coalesce(array_to_string(categories.alternate, '|'), '') AS alternates,
    addresses[1].locality AS locality, confidence, $point
FROM places

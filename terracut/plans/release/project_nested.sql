SELECT id, names.primary AS name, categories.primary AS category, confidence FROM places

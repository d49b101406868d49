SELECT theme, id, update_time FROM $features

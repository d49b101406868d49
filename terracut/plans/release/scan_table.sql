SELECT id, height, num_floors, class, provider, octet_length(geometry)::INT AS geometry_bytes FROM buildings

SELECT id, update_time, TIMESTAMPTZ '2025-01-22 00:00:00+00' AS ingested_at FROM buildings
